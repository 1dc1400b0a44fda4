"""Streaming recovery tests: run each job on partial input, fail it mid-batch, then resume on the rest."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.frames import (
    assert_matches_sql,
    assert_same_rows,
    column,
    entry,
    master,
    read_rows,
    write_rows,
)
from tests.support.workbooks import number, text, workbook
from tieout.plans import cleaning_sql, reconciliation_sql, streams, streams_sql
from tieout.schema import InputError
from tieout.session import get_shuffle_partitions, temporary_settings
from tieout.sources.tables import get_schema_ddl, load_table
from tieout.storage import store
from tieout.storage.store import StoredTable
from tieout.streaming import feeds, monitors
from tieout.streaming.replay import read_parquet_stream, replay

HEADER = "amount,transaction_id,vendor_id,txn_date"
# Maps each job to its streaming source table, its static tables and the SQL for its expected result.
JOBS = {
    feeds.clean_lines: ("export_rows", [], cleaning_sql.CLEAN_TRANSACTIONS),
    feeds.raise_exceptions: (
        "ledger_entries",
        ["vendor_master"],
        streams_sql.ROW_EXCEPTIONS,
    ),
    monitors.watch_duplicate_payments: (
        "ledger_entries",
        [],
        streams_sql.DUPLICATE_GROUPS,
    ),
    monitors.watch_reconciliation: (
        "ledger_entries",
        ["control_totals"],
        reconciliation_sql.RECONCILE_TOTALS,
    ),
    monitors.watch_daily_completeness: (
        "ledger_entries",
        [],
        streams_sql.DAILY_COMPLETENESS,
    ),
    monitors.watch_benford_by_month: (
        "ledger_entries",
        [],
        streams_sql.BENFORD_BY_MONTH,
    ),
}


@contextmanager
def failing_after_next_commit():
    """Fail after a table commits the batch but before the stream checkpoints it, forcing a replay on restart."""
    commit = store.create_marker

    def commit_and_fail(spark, path):
        commit(spark, path)
        raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(store, "create_marker", commit_and_fail)
        yield


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in box").mkdir()
    return tmp_path / "in box"


@pytest.mark.parametrize("job", JOBS)
def test_job_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, inbox, job
):
    source_table, static_tables, sql = JOBS[job]
    rows = read_rows(awkward_dir, source_table)
    schema = get_schema_ddl(source_table)

    def run_chunk(chunk):
        write_rows(inbox / f"{chunk}.parquet", source_table, rows[chunk::3])
        static_dfs = [load_table(spark, awkward_dir, name) for name in static_tables]
        return job(
            read_parquet_stream(spark, str(inbox), schema),
            *static_dfs,
            str(tmp_path / "job"),
        ).result()

    run_chunk(0)
    with failing_after_next_commit():
        run_chunk(1)
    result_df = run_chunk(2)

    if job is feeds.raise_exceptions:
        accepted_ids = column(
            StoredTable(spark, str(tmp_path / "job" / "accepted")).read(), "entry_id"
        )
        assert sorted([*accepted_ids, *set(column(result_df, "entry_id"))]) == sorted(
            row["entry_id"] for row in rows
        )
        columns = [
            "entry_id",
            "check_name",
            "issue",
            "transaction_id",
            "vendor_id",
            "txn_date",
            "amount",
            "source_file",
        ]
        result_df = result_df.select(*columns)
    assert_matches_sql(result_df, awkward_dir, sql)


def test_each_export_is_ingested_exactly_once(spark, tmp_path, inbox):
    def run():
        return feeds.ingest_files(spark, str(inbox), str(tmp_path / "job")).result()

    (inbox / "transactions_a%20 é.csv").write_text(
        f"{HEADER}\n1\n£1.00\n", encoding="utf-8"
    )
    (inbox / "notes.csv").write_text("amount\n99\n")
    run()
    sheet = [[text("approver"), text("Amount")], [text("kim"), number(2)]]
    (inbox / "transactions_b.xlsx").write_bytes(workbook(sheet))
    with failing_after_next_commit():
        run()
    (inbox / "transactions_c.csv").write_text("amount\n")

    expected_log = [
        ("transactions_a%20 é.csv", 2, 1, 1),
        ("transactions_b.xlsx", 1, 1, 2),
        ("transactions_c.csv", 0, 0, 0),
    ]
    assert_same_rows(run(), expected_log)
    transactions_df = StoredTable(spark, str(tmp_path / "job" / "transactions")).read()
    assert_same_rows(
        transactions_df.select("amount", "approver"), [(1, None), (2, "kim")]
    )


@pytest.mark.parametrize(
    ("files", "complaint"),
    [
        (
            {"transactions_1.csv": HEADER, "transactions_2.csv": ""},
            "transactions_2.csv has no header",
        ),
        ({"transactions_1.csv": "foo\n1\n"}, "missing from every file: amount"),
        (
            {"transactions_10:00.csv": HEADER, "transactions_2._COPYING_": HEADER},
            "2._COPYING_ wasn't loaded",
        ),
    ],
)
def test_invalid_or_skipped_export_raises_input_error(
    spark, tmp_path, inbox, files, complaint
):
    for name, content in files.items():
        (inbox / name).write_text(content)
    with pytest.raises(InputError, match=complaint):
        feeds.ingest_files(spark, str(inbox), str(tmp_path / "job")).result()


def test_stream_fails_on_empty_export_and_recovers_after_redelivery(
    spark, tmp_path, inbox
):
    def process_available():
        job = feeds.ingest_files(
            spark, str(inbox), str(tmp_path / "job"), every="100 milliseconds"
        )
        try:
            job.query.processAllAvailable()
        finally:
            job.query.stop()
        return job.table.read()

    (inbox / "transactions_1.csv").write_text(f"{HEADER}\n1\n")
    process_available()
    (inbox / "transactions_2.csv").write_text("")
    with pytest.raises(
        StreamingQueryException, match="transactions_2.csv has no header"
    ):
        process_available()
    (inbox / "transactions_2.csv").write_text(f"{HEADER}\n2\n")
    assert_same_rows(
        process_available(),
        [("transactions_1.csv", 1, 1, 1), ("transactions_2.csv", 1, 1, 2)],
    )


def test_live_folders_and_scratch_dirs_stay_bounded_across_batches(
    spark, tmp_path, inbox
):
    def count_scratch_dirs():
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rows-*")))

    for n in range(50):
        write_rows(inbox / f"{n}.parquet", "ledger_entries", [entry(n, vendor_id="V9")])
    initial_count = count_scratch_dirs()
    entries_df = read_parquet_stream(
        spark, str(inbox), get_schema_ddl("ledger_entries"), max_files=1
    )
    job = feeds.raise_exceptions(entries_df, master(spark, "V1"), str(tmp_path / "job"))
    assert column(job.result(), "entry_id") == list(range(50))
    assert (
        len(job.table.current_folders()) <= store.MAX_FOLDERS_TO_MERGE
        and count_scratch_dirs() == initial_count + 1
    )


def test_running_job_updates_table_incrementally(spark, awkward_dir, tmp_path, inbox):
    entries_df = read_parquet_stream(
        spark, str(inbox), get_schema_ddl("ledger_entries")
    )
    job = monitors.watch_benford_by_month(
        entries_df, str(tmp_path / "job"), every="100 milliseconds"
    )
    try:
        for n in (1, 2):
            write_rows(inbox / ".unfinished", "ledger_entries", [entry(n)])
            (inbox / ".unfinished").rename(inbox / f"{n}.parquet")
            job.query.processAllAvailable()
            assert_same_rows(job.table.read().select("month", "n"), [("2026-03", n)])
    finally:
        job.query.stop()


@pytest.mark.parametrize("n_files", [1, 5])
def test_replay_uses_multiple_batches_and_preserves_session_conf(
    spark, awkward_dir, tmp_path, n_files
):
    entries_df = load_table(spark, awkward_dir, "ledger_entries")
    original_conf = spark.conf.getAll
    entries_df.repartition(n_files).write.parquet(
        str(tmp_path / "ledger_entries.parquet")
    )
    job = monitors.watch_daily_completeness(
        replay(spark, str(tmp_path), "ledger_entries"), str(tmp_path / "job")
    )
    assert sum(column(job.result(), "n_rows")) == entries_df.count()
    assert sum(progress.numInputRows > 0 for progress in job.query.recentProgress) >= 3
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(("own_buffer_mb", "buffer_mb"), [("-1", "32"), ("16", "8")])
def test_large_ledger_uses_more_state_partitions_within_same_memory_budget(
    spark, tmp_path, monkeypatch, own_buffer_mb, buffer_mb
):
    rocksdb_prefix = "spark.sql.streaming.stateStore.rocksdb."
    cores = spark.sparkContext.defaultParallelism
    captured_conf = []
    original_watch = monitors.watch_duplicate_payments

    def capture_conf_and_watch(entries_df, folder):
        memory_conf = (
            spark.conf.get(rocksdb_prefix + name, None)
            for name in ("writeBufferSizeMB", "blockCacheSizeMB")
        )
        captured_conf.extend([get_shuffle_partitions(spark), *memory_conf])
        return original_watch(entries_df, folder)

    edge_cases = [
        {"invoice_number": None},
        {"vendor_id": None},
        {"amount": None},
        {"vendor_id": "", "amount": 0},
    ]
    rows = [
        entry(entry_id, **{"invoice_number": "I", **overrides})
        for entry_id, overrides in enumerate(edge_cases * 2)
    ]
    write_rows(
        tmp_path / "ledger_entries.parquet",
        "ledger_entries",
        [entry(8), *rows, entry(8), entry(9)],
    )
    monkeypatch.setattr(monitors, "watch_duplicate_payments", capture_conf_and_watch)
    monkeypatch.setattr(
        "tieout.streaming.replay.folder_bytes", lambda *_: cores * (64 << 20)
    )
    user_conf = {
        "spark.sql.shuffle.partitions": str(2 * cores),
        rocksdb_prefix + "writeBufferSizeMB": own_buffer_mb,
    }
    with temporary_settings(spark, user_conf):
        original_conf = spark.conf.getAll
        groups_df = streams.stream_duplicate_payments(spark, str(tmp_path))
        assert spark.conf.getAll == original_conf
    assert_same_rows(
        groups_df,
        [
            ("V1", None, 100, 2, 0, 4),
            ("", "I", 0, 2, 3, 7),
            ("V1", "INV-8", 100, 2, 8, 8),
        ],
    )
    assert captured_conf == [2 * cores, buffer_mb, "4"]
