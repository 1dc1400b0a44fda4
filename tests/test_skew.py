"""Test that the primitives return complete results and distribute work across tasks under data skew."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from tests.support.frames import assert_same_rows, column, ledger
from tieout.functions.frames import null_safe_join
from tieout.operators import lookalikes
from tieout.primitives import clusters
from tieout.primitives.keyed import (
    BROADCAST_BYTES,
    ROWS_PER_SALT_BUCKET,
    join_lookup,
    filter_duplicate_keys,
)
from tieout.primitives.running import with_rank, with_running_total
from tieout.session import temporary_settings


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half of the keys are 0, a quarter are null, and the rest are unique."""
    key_expr = "case when id % 2 = 0 then 0 when id % 4 = 1 then id end as key"
    return spark.range(4000).selectExpr("id as entry_id", key_expr)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, rows, how):
    lookup = spark.sql(
        "values (0L, 'frequent'), (null, 'none'), (5L, 'single'), (-1L, 'unused') as t(key, note)"
    )
    assert_same_rows(
        join_lookup(rows, lookup, ["key"], how),
        null_safe_join(rows, lookup, ["key"], how).collect(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_lookup_matches_int_and_bigint_join_keys(spark, rows):
    assert (
        join_lookup(rows, spark.sql("select cast(0 as int) as key"), ["key"]).count()
        == 2000
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("limit", "join"), [(0, "SortMergeJoin"), (5000, "ShuffledHashJoin")]
)
def test_unmatched_hot_key_is_distributed_across_partitions(
    spark, rows, capsys, limit, join
):
    settings = {
        ROWS_PER_SALT_BUCKET: "20",
        BROADCAST_BYTES: str(limit),
        "spark.sql.shuffle.partitions": "12",
    }
    with temporary_settings(spark, settings):
        joined = join_lookup(
            rows,
            spark.range(1, 1000, 1, 1).selectExpr("id as key", "true as found"),
            ["key"],
            "left",
        )
    joined.explain()
    assert join in capsys.readouterr().out
    partition_sizes = Counter(
        row.task for row in joined.withColumn("task", spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 4000 / 3


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_duplicates_are_retained_and_distributed_across_partitions(spark, rows):
    with temporary_settings(
        spark, {ROWS_PER_SALT_BUCKET: "100", "spark.sql.shuffle.partitions": "12"}
    ):
        duplicates = (
            filter_duplicate_keys(rows, ["key"])
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert sorted(row.entry_id for row in duplicates) == [
        i for i in range(4000) if i % 4 != 1
    ]
    assert max(Counter(row.task for row in duplicates).values()) < 3000 / 3


@pytest.mark.parametrize("slice_rows", [2, 50_000])
def test_recurring_fee_cases_split_on_date_gaps_regardless_of_salt_bucket_size(
    spark, slice_rows
):
    day_offsets = [*range(87, -1, -3), 91, *range(95, 125)]
    entries = ledger(
        spark,
        *({"txn_date": date(2026, 1, 1) + timedelta(offset)} for offset in day_offsets),
    )
    expected = [
        *((entry_id, 1, 30) for entry_id in range(1, 31)),
        *((entry_id, 32, 30) for entry_id in range(32, 62)),
    ]
    with temporary_settings(spark, {ROWS_PER_SALT_BUCKET: str(slice_rows)}):
        assert_same_rows(lookalikes.duplicate_cases(entries), expected)


@pytest.mark.usefixtures("as_if_large")
def test_running_total_accumulates_per_key_across_blocks(rows):
    totals = with_running_total(
        rows, "total", col("entry_id"), ["entry_id"], per=["key"]
    )
    expected = [
        *accumulate(range(0, 4000, 2)),
        *accumulate(range(3, 4000, 4)),
        *range(1, 4000, 4),
    ]
    assert column(totals, "total") == sorted(expected)


@pytest.mark.usefixtures("as_if_large")
def test_rank_is_global_across_blocks(rows):
    ranked = with_rank(rows, "rank", [desc("entry_id")])
    assert_same_rows(
        ranked.select("entry_id", "rank"), [(i, 4000 - i) for i in range(4000)]
    )


@pytest.mark.parametrize("finish_at", [20, 10_000])
def test_finds_connected_components_for_long_chain_large_star_and_pairs(
    spark, monkeypatch, finish_at
):
    monkeypatch.setattr(clusters, "FINISH_AT_LINKS", finish_at)
    ids = random.Random(2).sample(range(10_000), 700)
    chain = ids[:300]
    star = ids[300:600]
    pairs = list(zip(ids[600:650], ids[650:]))
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:]), *pairs]
    memberships = spark.createDataFrame(
        [(id_, min(edge)) for edge in edges for id_ in edge], ["member", "anchor"]
    )
    expected = [
        (id_, min(cluster), len(cluster))
        for cluster in (chain, star, *pairs)
        for id_ in cluster
    ]
    assert_same_rows(clusters.cluster_members(memberships), expected)


def test_file_overlap_counts_shared_posting_for_every_file_pair(spark):
    files = [f"{i:03d}.csv" for i in range(3 * lookalikes.FILES_PER_SLICE)]
    entries = ledger(
        spark,
        *(
            {"transaction_id": "T", "invoice_number": "I", "source_file": file}
            for file in files
        ),
    )
    assert_same_rows(
        lookalikes.file_overlap(entries),
        [(*pair, 1, 100) for pair in combinations(files, 2)],
    )


def test_near_duplicates_finds_all_matches_for_recurring_fee_with_consecutive_invoices(
    spark,
):
    entries = ledger(
        spark, *({"invoice_number": f"F{i % 1000:03d}"} for i in range(3000))
    )
    assert column(lookalikes.near_duplicates(entries), "n_matches") == [3 * 27] * 3000
