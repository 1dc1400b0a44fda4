"""Inject known defects into a copy of a real ledger to verify at full scale that the audit detects them.

Row selection depends only on the seed and each row's key, so the same seed always injects the same defects.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    date_format,
    explode,
    format_number,
    lit,
    lower,
    regexp_replace,
    split,
    upper,
    when,
)

from tieout.functions.draws import DEFAULT_SEED, KeyedRandom, select_option
from tieout.functions.frames import union_by_name
from tieout.operators import findings
from tieout.operators.controls import (
    COMPLETENESS,
    DUPLICATE_PAYMENTS,
    REFERENTIAL_INTEGRITY,
)
from tieout.operators.vendors import get_known_vendor_ids
from tieout.schema import MONEY

DUPLICATE_RATE = 0.015
MAX_DAYS_LATER = 3

# Fraction of rows affected by each defect, in the order the defects are applied.
DEFECT_RATES = {
    "orphan_vendor": 0.008,
    "null_amount": 0.006,
    "null_vendor": 0.004,
    "null_date": 0.003,
    "leading_nine": 0.012,
}
# Amounts injected to over-represent 9 as a leading digit.
LEADING_NINE_AMOUNTS = (9000, 9500, 9999, 90000, 95000)

# Date formats used by exports: ISO, day first, with month name, month first.
DATE_STYLES = ("yyyy-MM-dd", "dd/MM/yyyy", "dd MMM yyyy", "MM/dd/yyyy")
NOISY_NAME_RATE = 0.3

CHECK_BY_DEFECT = {
    "duplicate": DUPLICATE_PAYMENTS,
    "orphan_vendor": REFERENTIAL_INTEGRITY,
    "null_amount": COMPLETENESS,
    "null_vendor": COMPLETENESS,
    "null_date": COMPLETENESS,
}
# An injected duplicate keeps the entry ID of its source row.
SEEDED_KEY = ("entry_id", "planted")


def seed_duplicates(
    ledger: DataFrame, seed: int = DEFAULT_SEED, rate: float = DUPLICATE_RATE
) -> DataFrame:
    """Add duplicates of some entries, flagged ``planted``, with new transaction IDs and dates up to three days later."""
    rng = KeyedRandom(seed)
    is_injected = col("planted")
    injected_flags = when(rng.chance("duplicate", rate), lit([False, True])).otherwise(
        lit([False])
    )
    new_id = concat_ws(
        "-", _unused_prefix(ledger, "transaction_id", "PLANTED"), col("entry_id")
    )
    new_date = date_add(
        "txn_date", rng.below("days_later", MAX_DAYS_LATER + 1).cast("int")
    )
    return ledger.withColumn("planted", explode(injected_flags)).withColumns(
        {
            "transaction_id": when(is_injected, new_id).otherwise(
                col("transaction_id")
            ),
            "txn_date": when(is_injected, new_date).otherwise(col("txn_date")),
        }
    )


def seed_value_defects(
    ledger: DataFrame,
    master: DataFrame,
    seed: int = DEFAULT_SEED,
    rates: Mapping[str, float] = DEFECT_RATES,
) -> DataFrame:
    """Overwrite some ledger values and list each row's ``defects``. Defects missing from ``rates`` are disabled."""
    if unknown := set(rates) - set(DEFECT_RATES):
        raise ValueError(f"Unknown defects: {', '.join(sorted(unknown))}")
    rng = KeyedRandom(
        seed, [column for column in SEEDED_KEY if column in ledger.columns]
    )
    orphan_prefix = _unused_prefix(
        get_known_vendor_ids(master), "vendor_id", "UNLISTED"
    )
    overwrites = {
        "orphan_vendor": (
            "vendor_id",
            concat_ws("-", orphan_prefix, rng.below("orphan_number", 1000)),
        ),
        "null_amount": ("amount", None),
        "null_vendor": ("vendor_id", None),
        "null_date": ("txn_date", None),
        "leading_nine": (
            "amount",
            rng.one_of("nine", list(map(lit, LEADING_NINE_AMOUNTS))).cast(MONEY),
        ),
    }
    defect_conditions = {
        defect: rng.chance(defect, rates.get(defect, 0)) for defect in DEFECT_RATES
    }
    column_updates = {}
    for defect, has_defect in defect_conditions.items():
        column, value = overwrites[defect]
        column_updates[column] = when(has_defect, value).otherwise(
            column_updates.get(column, col(column))
        )
    defects = concat_ws(
        ",",
        *(when(has_defect, defect) for defect, has_defect in defect_conditions.items()),
    )
    return ledger.withColumns({**column_updates, "defects": defects})


def with_format_noise(ledger: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add each amount and date as a string in a random export format, along with that format's 1-based index."""
    rng = KeyedRandom(seed)
    with_separators = format_number("amount", 2)
    plain = col("amount").cast(MONEY).cast("string")
    variants_by_field = {
        "amount": [
            concat(lit("£"), with_separators),
            with_separators,
            plain,
            regexp_replace(plain, "0$", ""),
        ],
        "date": [date_format("txn_date", pattern) for pattern in DATE_STYLES],
    }
    for field, variants in variants_by_field.items():
        ledger = ledger.withColumn(
            f"{field}_style",
            (rng.below(f"{field}_style", len(variants)) + 1).cast("int"),
        )
        ledger = ledger.withColumn(
            f"{field}_text",
            coalesce(select_option(col(f"{field}_style"), variants), lit("")),
        )
    return ledger


def with_name_noise(
    master: DataFrame, seed: int = DEFAULT_SEED, rate: float = NOISY_NAME_RATE
) -> DataFrame:
    """Return the vendor master with some names upper-cased, padded with whitespace or lower-cased."""
    rng = KeyedRandom(seed, ["line_no"])
    name = col("vendor_name")
    noisy_name = rng.one_of(
        "name_style", [upper(name), concat(lit("  "), name, lit(" ")), lower(name)]
    )
    return master.withColumn(
        "vendor_name", when(rng.chance("noisy_name", rate), noisy_name).otherwise(name)
    )


def trace_defects(seeded: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row per injected ``defect`` that a check should flag, with its values and whether it was ``caught``.

    ``seeded`` must be the output of ``seed_duplicates`` followed by ``seed_value_defects``.
    """
    checks = [
        check
        for check in findings.build_entry_checks(seeded, master)
        if check.name in CHECK_BY_DEFECT.values()
    ]
    defect_names = split(
        concat_ws(",", when(col("planted"), "duplicate"), "defects"), ","
    )
    defect_rows = (
        findings.with_flags(checks)
        .filter("planted or defects != ''")
        .withColumn("defect", explode(defect_names))
    )
    is_detected = coalesce(
        *(
            when(col("check_name") == check.name, findings.flag(check.name))
            for check in checks
        )
    )
    traced = _with_check_name(defect_rows).filter("check_name is not null")
    return traced.select(
        *seeded.columns, "defect", "check_name", is_detected.alias("caught")
    )


def recall(traced: DataFrame) -> DataFrame:
    """Count the injected and detected defects of every type from the output of ``trace_defects``."""
    defect_types = traced.sparkSession.tvf.explode(lit(list(CHECK_BY_DEFECT))).toDF(
        "defect"
    )
    outcomes = _with_check_name(
        union_by_name([traced.select("defect", "caught"), defect_types])
    )
    return outcomes.groupBy("defect", "check_name").agg(
        count("caught").alias("n_planted"), count_if("caught").alias("n_caught")
    )


def _with_check_name(defects: DataFrame) -> DataFrame:
    checks = (
        when(col("defect") == defect, check)
        for defect, check in CHECK_BY_DEFECT.items()
    )
    return defects.withColumn("check_name", coalesce(*checks))


def _unused_prefix(df: DataFrame, column: str, base_prefix: str) -> Column:
    """Return a collision-free ID prefix: the largest value starting with ``base_prefix``, else ``base_prefix``."""
    (max_value,) = (
        df.filter(col(column).startswith(base_prefix)).agg(F.max(column)).first()
    )
    return lit(max_value or base_prefix)
