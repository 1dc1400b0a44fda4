"""Load a landing folder into a data folder that the named queries can run against."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import localtimestamp

from tieout.functions.dates import DATE_FORMATS, DateFormat
from tieout.operators.cleaning import parse_values, deduplicate_with_lineage
from tieout.primitives.running import with_rank
from tieout.schema import CRITICAL_COLUMNS
from tieout.sources.landing import find_exports, read_control_totals, read_vendor_master
from tieout.sources.tables import TABLE_SCHEMAS, table_path
from tieout.storage.scratch import materialize


def build_data_folder(
    spark: SparkSession,
    landing_folder: str,
    data_dir: str,
    date_formats: Sequence[DateFormat] = DATE_FORMATS,
) -> None:
    """Write the ``ledger_entries``, ``vendor_master`` and ``control_totals`` tables, which must not already exist.

    Ledger entries and vendor records are numbered by file name and then line number, so the numbering is
    deterministic for the same input files. Each entry's ``received_at`` is set to the current timestamp.
    """
    control_totals = materialize(read_control_totals(spark, landing_folder))
    vendors_df = read_vendor_master(spark, landing_folder).withColumnRenamed(
        "line_no", "_place"
    )
    raw_df = find_exports(spark, landing_folder).requiring(CRITICAL_COLUMNS).rows()
    ledger_df = deduplicate_with_lineage(parse_values(raw_df, date_formats)).withColumn(
        "received_at", localtimestamp()
    )
    tables = {
        "ledger_entries": with_rank(
            ledger_df, "entry_id", ["source_file", "first_line_no"]
        ),
        "vendor_master": with_rank(vendors_df, "line_no", ["source_file", "_place"]),
        "control_totals": control_totals,
    }
    for name, df in tables.items():
        df.select(*TABLE_SCHEMAS[name]).write.parquet(table_path(data_dir, name))
