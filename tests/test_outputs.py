import csv

import pytest
from pyspark.sql.functions import assert_true, col

from tests.support.frames import assert_same_rows, column
from tieout.schema import InputError
from tieout.storage.outputs import CSV, publish, publish_table

TEXTS = [
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r",
    "\r\n",
    " pad ",
    "\t",
    "#é紙",
    "NA",
    "",
    None,
]


def test_output_path_contains_only_last_successful_run(spark, tmp_path):
    def read_ids(path):
        return column(
            spark.read.csv(str(path), header=True, recursiveFileLookup=True), "id"
        )

    publish(spark.range(2), str(tmp_path), "report", CSV)
    failing_df = spark.range(10, 20).filter(
        assert_true(col("id") < 19, "stopped midway").isNull()
    )
    with pytest.raises(Exception, match="stopped midway"):
        publish(failing_df, str(tmp_path), "report", CSV)
    assert read_ids(tmp_path / "report") == ["0", "1"]
    publish(spark.range(5, 6), str(tmp_path), "report", CSV)
    assert read_ids(tmp_path / "report") == read_ids(tmp_path) == ["5"]


def test_publish_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("mine")
    with pytest.raises(InputError, match="is in the way"):
        publish(spark.range(1), str(tmp_path), "report")
    assert (tmp_path / "report" / "notes.txt").read_text() == "mine"


def test_new_table_versions_are_visible_to_other_sessions(spark, tmp_path):
    other_session = spark.newSession()
    output_dir = str(tmp_path / "odd [name] `é`")
    publish_table(spark.range(2), output_dir, "figures")
    assert column(other_session.table("figures"), "id") == [0, 1]
    publish_table(spark.range(1).selectExpr("7 as other"), output_dir, "figures")
    assert column(other_session.table("figures"), "other") == [7]


def test_csv_text_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rows = [(text, i, text) for i, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "first string, at int, last string").coalesce(1)
    assert_same_rows(publish(df, str(tmp_path), "report", CSV), rows)

    (part_file,) = (tmp_path / "report").glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as csv_file:
        assert [record["last"] for record in csv.DictReader(csv_file)] == [
            text or "" for text in TEXTS
        ]
