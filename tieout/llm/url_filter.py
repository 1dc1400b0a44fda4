"""Point-in-time filtering of web captures against blocklists and allowlists.

Blocking a domain that became spam last year shouldn't remove its older pages from a corpus. Timestamped list entries
are therefore converted to validity intervals, and each capture is joined as of its fetch time to the intervals for its
host and path. The join key is (target, period), so a capture only matches the few intervals that overlap its own day.
Everything runs in the JVM.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    concat,
    explode,
    floor,
    isnull,
    lag,
    lead,
    least,
    length,
    lit,
    lower,
    max_by,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    unix_seconds,
    when,
)

from tieout.primitives.keyed import join_lookup
from tieout.storage.scratch import materialize

# In ascending order of precedence, which breaks ties between entries with the same list, target and timestamp.
ACTIONS = ("remove", "allow", "block")
PERIOD_SECONDS = 24 * 60 * 60

_LIST_ENTRY_KEY = ("list_name", "target")
_CAPTURE_KEY = ("url", "fetched_at")
# Optional scheme and user info, then the host (group 1), an optional port and the path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#\s]*)[^/?#]*([^?#\s]*)"


def filter_urls(
    captures: DataFrame, entries: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Add ``listing`` and ``blocked`` columns to ``captures`` (``url``, ``fetched_at``), keeping all rows and columns.

    See ``validity_intervals`` for the schema of ``entries``. A target also matches its subdomains and subpaths. Among
    the intervals that match a capture at its fetch time, ``listing`` is the one with the longest host, then the
    longest path. Ties go to block over allow, then to the list name that sorts last.

    A capture with no host or fetch time has a null listing and is not blocked, as do all captures when ``entries`` is
    empty. Duplicate captures are preserved. Existing ``listing`` or ``blocked`` columns are replaced.
    ``period_seconds`` only controls how the join is bucketed and does not affect the result.
    """
    keyed_captures = captures.select(
        col("url").cast("string"),
        col("fetched_at").cast("timestamp"),
        struct("*").alias("row"),
    )
    intervals = materialize(validity_intervals(entries))
    probes = _match_targets(keyed_captures.select(*_CAPTURE_KEY).dropna(), intervals)
    probes = materialize(
        probes.withColumn("period", _period_index("fetched_at", period_seconds))
    )

    joined = join_lookup(
        probes,
        _expand_intervals_by_period(intervals, probes, period_seconds),
        ["target", "period"],
    )
    active = joined.filter(
        "valid_from <= fetched_at and (valid_to is null or fetched_at < valid_to)"
    )
    listing = struct(*_LIST_ENTRY_KEY, "action", "valid_from", "valid_to")
    precedence = struct(
        length(_extract_host("target")),
        length("target"),
        col("action") == "block",
        "list_name",
    )
    best_matches = active.groupBy(*_CAPTURE_KEY).agg(
        max_by(listing, precedence).alias("listing")
    )

    is_blocked = col("listing.action").eqNullSafe("block")
    output_row = (
        col("row").withField("listing", col("listing")).withField("blocked", is_blocked)
    )
    return (
        join_lookup(keyed_captures, best_matches, _CAPTURE_KEY, "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals during which each list blocked or allowed each target.

    An entry has a ``list_name``, a ``target`` such as ``example.com`` or ``example.com/forum``, an ``action`` from
    ``ACTIONS``, ``effective_at`` and a nullable ``expires_at``. It is valid until it expires or is superseded by a
    later entry for the same list and target; ``valid_to`` is null if neither happens. Entries missing a host, a known
    action or a start time are ignored. Duplicate entries count once, and a null list name is treated as its own list.
    """
    normalized = entries.select(
        "list_name",
        when(
            _extract_host("target") != "",
            concat(_extract_host("target"), _extract_path("target")),
        ).alias("target"),
        col("effective_at").cast("timestamp").alias("valid_from"),
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
            isnull("expires_at"),
            col("expires_at").cast("timestamp").alias("expires_at"),
            "action",
        ).alias("terms"),
    )
    valid_entries = normalized.filter(
        "target is not null and valid_from is not null and terms.strength > 0"
    )
    changes = valid_entries.groupBy(*_LIST_ENTRY_KEY, "valid_from").agg(
        F.max("terms").alias("terms")
    )

    # Partition by day so no task sorts a target's full history. The next later change closes each day's last interval.
    changes = changes.withColumn("day", _period_index("valid_from", PERIOD_SECONDS))
    first_daily_changes = changes.groupBy(*_LIST_ENTRY_KEY, "day").agg(
        F.min("valid_from").alias("valid_from")
    )
    sentinels = first_daily_changes.withColumn(
        "day", lag("day").over(Window.partitionBy(*_LIST_ENTRY_KEY).orderBy("day"))
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy(*_LIST_ENTRY_KEY, "day").orderBy("valid_from")
    )
    with_next_change = changes.unionByName(
        sentinels, allowMissingColumns=True
    ).withColumn("following", next_valid_from)
    valid_to = least("following", "terms.expires_at").alias("valid_to")
    intervals = with_next_change.select(
        *_LIST_ENTRY_KEY, "terms.action", "valid_from", valid_to
    )
    return intervals.filter(
        "action != 'remove' and (valid_to is null or valid_from < valid_to)"
    )


def _match_targets(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Pair each capture with every listed ``target`` it matches. Candidate depth is capped at the deepest listed target."""
    max_host_depth, max_path_depth = intervals.agg(
        F.max(_count_segments(_extract_host("target"), r"\.")),
        F.max(_count_segments(_extract_path("target"), "/")),
    ).first()

    def explode_depths(text: Column, separator: str, max_depth: int | None) -> Column:
        return explode(
            sequence(
                lit(1), least(_count_segments(text, separator), lit(max_depth or 1))
            )
        )

    parts = captures.withColumns(
        {"host": _extract_host("url"), "path": _extract_path("url")}
    )
    parts = parts.withColumn(
        "labels", explode_depths(col("host"), r"\.", max_host_depth)
    )
    parts = parts.withColumn("steps", explode_depths(col("path"), "/", max_path_depth))
    target = "substring_index(host, '.', -labels) || substring_index(path, '/', steps) as target"
    return join_lookup(
        parts.selectExpr(*_CAPTURE_KEY, target),
        intervals.select("target").distinct(),
        ["target"],
        "left_semi",
    )


def _expand_intervals_by_period(
    intervals: DataFrame, probes: DataFrame, period_seconds: int
) -> DataFrame:
    """Emit each interval for its starting ``period`` and for each later period it spans that has probes for its target."""
    first_period = _period_index("valid_from", period_seconds)
    last_period = _period_index("valid_to", period_seconds)
    multi_period = intervals.filter(last_period.isNull() | (last_period > first_period))
    expanded = join_lookup(
        probes.select("target", "period").distinct(), multi_period, ["target"]
    )
    expanded = expanded.filter(
        (col("period") > first_period)
        & (last_period.isNull() | (col("period") <= last_period))
    )
    return intervals.withColumn("period", first_period).unionByName(expanded)


def _extract_host(url_col: str) -> Column:
    return btrim(lower(regexp_extract(url_col, _URL_PATTERN, 1)), lit("."))


def _extract_path(url_col: str) -> Column:
    return rtrim(regexp_extract(url_col, _URL_PATTERN, 2), lit("/"))


def _count_segments(text: Column, separator: str) -> Column:
    return size(split(text, separator))


def _period_index(timestamp_col: str, period_seconds: int) -> Column:
    return floor(unix_seconds(timestamp_col) / period_seconds)
