import pytest
from pyspark.sql.functions import assert_true, col

from tests.support.frames import assert_same_rows, column
from tieout.schema import InputError
from tieout.storage import store
from tieout.storage.scratch import materialize
from tieout.storage.store import StoredTable


def publish(df, folder):
    table = StoredTable(df.sparkSession, folder, df.schema)
    table.replace(df)
    return table


def test_overwrite_does_not_affect_existing_reader(spark, tmp_path):
    before_df = publish(spark.range(3), str(tmp_path)).read()
    after_df = publish(before_df.filter("id > 0"), str(tmp_path)).read()
    assert (column(before_df, "id"), column(after_df, "id")) == ([0, 1, 2], [1, 2])


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = publish(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            spark.range(10, 20).filter(
                assert_true(col("id") < 19, "stopped midway").isNull()
            )
        )
    assert column(table.read(), "id") == [0, 1]
    table.replace(spark.range(5, 6))
    assert column(table.read(), "id") == [5]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "odd [name] *"))
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert column(table.read(), "id") == [0, 1]


def test_append_is_idempotent_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS_TO_MERGE", 3)
    table = StoredTable(spark, str(tmp_path), "id long")
    for batch_id in sorted([*range(9)] * 2):
        table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        assert len(list((tmp_path / "_commits").glob("0*"))) <= 3
    assert column(table.read(), "id") == list(range(9))


def test_upsert_replaces_rows_by_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_FOLDERS_TO_MERGE", 2)
    table = StoredTable(spark, str(tmp_path), "a int, b int, v int", ["a", "b"])
    for version, key in enumerate(["1, null", "2, 2", "1, null", "2, 2"]):
        updates_df = spark.sql(
            f"values ({key}, {version}), (null, cast(null as int), {version})"
        )
        table.upsert(updates_df.toDF("a", "b", "v"))
    assert_same_rows(
        table.read(),
        [(1, None, 2), (2, 2, 3), *((None, None, version) for version in range(4))],
    )
    assert len(table.current_folders()) == 2


def test_reading_unwritten_table_requires_schema(spark, tmp_path):
    assert StoredTable(spark, str(tmp_path), "id long").read().count() == 0
    with pytest.raises(InputError, match="Nothing has been published"):
        StoredTable(spark, str(tmp_path)).read()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(checkpoint_dir in file for file in files)
