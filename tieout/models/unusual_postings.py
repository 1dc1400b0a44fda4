"""Unsupervised anomaly scoring for ledger postings.

The likelihood of each score component is estimated from frequencies in the ledger itself. Its surprisal is the negative
log-likelihood, so the components share one scale, sum to the score, and explain that score to an auditor.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    log,
    log1p,
    log2,
    rint,
    signum,
    size,
    sqrt,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from tieout.functions.dates import month_index
from tieout.functions.text import nominal_code, words
from tieout.operators.vendors import with_in_master
from tieout.primitives.keyed import Lookup, join_lookup
from tieout.primitives.running import with_rank
from tieout.session import run_concurrently
from tieout.storage.scratch import materialize

SCORE_COMPONENTS = ("vendor", "account", "amount", "timing", "wording")

# A vendor's standard deviation of log amounts is shrunk towards a prior of one, weighted as this many entries.
PRIOR_PSEUDOCOUNT = 5
# Approximate number of occurrences before a word is treated as typical for an account.
FAMILIARITY_THRESHOLD = 20

_OUTPUT_COLUMNS = ("entry_id", "vendor_id", "gl_account", "txn_date", "amount")


def score_postings(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Return each entry with its surprisal per component, their sum as ``score``, ``main_reason`` and ``unusual_rank``.

    The components measure whether the vendor is in the vendor master, whether it usually posts to this nominal code,
    whether the amount is typical for it, whether the weekend flag and arrival delay are common, and whether the
    description's words are typical for the code.
    """
    entries = ledger.withColumns(
        {"code": nominal_code(col("gl_account")), "timing": _timing_bucket()}
    )
    entries = entries.withColumn("wording", xxhash64("code", lit(0), "description"))
    vendor_profiles, timing_scores, description_scores = run_concurrently(
        ledger.sparkSession,
        lambda: _build_vendor_profiles(entries, master),
        lambda: _compute_timing_surprisal(entries),
        lambda: _compute_description_surprisal(entries),
    )
    enriched = entries
    for table, join_keys in (
        (timing_scores, ["timing"]),
        (description_scores, ["wording"]),
        (vendor_profiles, ["vendor_id", "code"]),
    ):
        enriched = Lookup(table, join_keys).join(enriched, like=entries)

    # Student's t with four degrees of freedom: its heavy tails stop an extreme amount from dominating the other components.
    z_score = (_log_abs_amount() - col("usual_size")) / col("spread")
    enriched = enriched.withColumn(
        "amount_surprise", coalesce(2.5 * log1p(z_score**2 / 4), lit(0.0))
    )
    surprisal_cols = {
        component: f"{component}_surprise" for component in SCORE_COMPONENTS
    }
    rounded = enriched.select(
        *_OUTPUT_COLUMNS,
        *(_round_score(col(name)).alias(name) for name in surprisal_cols.values()),
    )
    max_surprisal = greatest(*surprisal_cols.values())
    main_reason = coalesce(
        *(
            when(col(name) == max_surprisal, component)
            for component, name in surprisal_cols.items()
        )
    )
    scored = rounded.withColumns(
        {
            "score": _round_score(sum(map(col, surprisal_cols.values()))),
            "main_reason": main_reason,
        }
    )
    return with_rank(materialize(scored), "unusual_rank", [desc("score"), "entry_id"])


def _round_score(score: Column) -> Column:
    """Round to three decimal places so that floating-point summation order doesn't affect the ranks."""
    return rint(score * 1000) / 1000


def _log_abs_amount() -> Column:
    return log1p(F.abs("amount"))


def _timing_bucket() -> Column:
    """Return a struct of the entry's weekend flag and its arrival delay in months, bucketed on a signed log2 scale."""
    delay_months = month_index(col("received_at")) - month_index(col("txn_date"))
    delay_bucket = (signum(delay_months) * ceil(log2(F.abs(delay_months) + 1))).cast(
        "int"
    )
    return struct(
        (weekday("txn_date") >= 5).alias("weekend"), delay_bucket.alias("delay")
    )


def _compute_timing_surprisal(entries: DataFrame) -> DataFrame:
    timing_counts = materialize(entries.groupBy("timing").count())
    n_entries = timing_counts.agg(F.sum("count")).scalar()
    return timing_counts.select(
        "timing", log(n_entries / col("count")).alias("timing_surprise")
    )


def _build_vendor_profiles(entries: DataFrame, master: DataFrame) -> DataFrame:
    """Return the vendor and account surprisal for each (vendor, code) pair.

    Also includes the mean (``usual_size``) and smoothed standard deviation (``spread``) of the vendor's log amounts.
    """
    log_amount = _log_abs_amount()
    sum_exprs = {
        "n": lit(1),
        "n_sizes": log_amount.isNotNull().cast("int"),
        "sizes": log_amount,
        "squares": log_amount * log_amount,
    }
    vendor_code_stats = materialize(
        entries.groupBy("vendor_id", "code").agg(
            *(F.sum(sum_exprs[name]).alias(name) for name in sum_exprs)
        )
    )

    mean_log_amount = try_divide(F.sum("sizes"), F.sum("n_sizes"))
    squared_deviations = F.abs(F.sum("squares") - F.sum("sizes") * mean_log_amount)
    vendor_stats = vendor_code_stats.groupBy("vendor_id").agg(
        F.sum("n").alias("vendor_n"),
        mean_log_amount.alias("usual_size"),
        sqrt(
            (squared_deviations + PRIOR_PSEUDOCOUNT)
            / (F.sum("n_sizes") + PRIOR_PSEUDOCOUNT)
        ).alias("spread"),
    )
    vendor_stats = materialize(with_in_master(vendor_stats, master))
    in_master = col("in_master")
    in_master_count = F.sum(when(in_master, col("vendor_n")).otherwise(0))
    in_master_fraction = vendor_stats.agg(
        try_divide(in_master_count, F.sum("vendor_n"))
    ).scalar()
    return join_lookup(vendor_code_stats, vendor_stats, ["vendor_id"]).select(
        "vendor_id",
        "code",
        "usual_size",
        "spread",
        F.abs(
            log(when(in_master, in_master_fraction).otherwise(1 - in_master_fraction))
        ).alias("vendor_surprise"),
        log(col("vendor_n") / col("n")).alias("account_surprise"),
    )


def _compute_description_surprisal(entries: DataFrame) -> DataFrame:
    """For each (description, code) pair, return the minimum over its words of the code's surprisal given the word."""
    tokens = words(col("description"))
    word = explode(when(size(tokens) > 0, tokens).otherwise(lit([""])))
    exploded = (
        entries.groupBy("wording", "code", "description")
        .count()
        .withColumn("word", word)
    )
    occurrences = materialize(
        exploded.select("wording", "code", "count", xxhash64("word").alias("word"))
    )
    word_code_counts = occurrences.groupBy("word", "code").agg(
        F.sum("count").alias("in_code")
    )
    word_totals = occurrences.groupBy("word").agg(
        (F.sum("count") + FAMILIARITY_THRESHOLD).alias("overall")
    )
    surprisals = join_lookup(word_code_counts, word_totals, ["word"]).selectExpr(
        "word", "code", "ln(overall / in_code) as surprise"
    )
    return (
        join_lookup(occurrences, surprisals, ["word", "code"])
        .groupBy("wording")
        .agg(F.min("surprise").alias("wording_surprise"))
    )
