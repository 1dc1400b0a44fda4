"""Audit accounts-payable ledgers on Apache Spark."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from decimal import Decimal
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tieout import plans
from tieout.functions.draws import DEFAULT_SEED
from tieout.functions.money import PENNY
from tieout.jobs.audit import register_audit_tables, run_audit
from tieout.jobs.drills import write_practice_folder
from tieout.jobs.loading import build_data_folder
from tieout.schema import InputError
from tieout.session import build_session
from tieout.sources.tables import load_ledger, load_table
from tieout.storage.outputs import CSV, PARQUET
from tieout.streaming.feeds import ingest_files

log = logging.getLogger("tieout")

_FORMATS = {file_format.name: file_format for file_format in (PARQUET, CSV)}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 for invalid input; failed controls are findings, not errors."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(args)
    except InputError as error:
        log.error("%s", error)
        return 1
    return 0


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in ``tieout.plans`` that return a DataFrame, keyed by name."""
    modules = (
        import_module(module.name)
        for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] is DataFrame
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    audit = add_command("audit", _audit, "input_folder", "output_folder")
    audit.add_argument(
        "--tolerance",
        type=Decimal,
        default=PENNY,
        help="largest variance that reconciles",
    )
    watch = add_command("watch", _watch, "input_folder", "output_folder")
    watch.add_argument(
        "--every", help="keep looking at this interval, such as '5 minutes'"
    )
    add_command("load", _load, "input_folder", "data_dir")
    practice = add_command("practice", _practice, "data_dir", "output_folder")
    practice.add_argument("--seed", type=int, default=DEFAULT_SEED)
    for query in (
        add_command("sql", _sql, "output_folder", "statement"),
        add_command("query", _query, "name", "data_dir"),
    ):
        query.add_argument(
            "--output",
            help="a new folder for the whole result; otherwise its first rows are shown",
        )
        query.add_argument("--format", choices=_FORMATS, default=PARQUET.name)
    add_command("list", _list)
    return parser


def _audit(args: argparse.Namespace) -> None:
    """Audit a landing folder, publishing its tables and reports."""
    run_audit(build_session(), args.input_folder, args.output_folder, args.tolerance)


def _watch(args: argparse.Namespace) -> None:
    """Ingest new exports from a landing folder."""
    ingest_files(
        build_session(), args.input_folder, args.output_folder, args.every
    ).result()


def _load(args: argparse.Namespace) -> None:
    """Convert a landing folder into a data folder for the named queries."""
    build_data_folder(build_session(), args.input_folder, args.data_dir)


def _practice(args: argparse.Namespace) -> None:
    """Generate a landing folder with injected defects from the ledger in a data folder."""
    spark = build_session()
    ledger_df = load_ledger(spark, args.data_dir)
    vendor_master_df = load_table(spark, args.data_dir, "vendor_master")
    write_practice_folder(ledger_df, vendor_master_df, args.output_folder, args.seed)


def _sql(args: argparse.Namespace) -> None:
    """Run SQL on the tables that an audit has published."""
    spark = build_session()
    register_audit_tables(spark, args.output_folder)
    _write_or_show(spark.sql(args.statement), args)


def _query(args: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    queries = named_queries()
    if args.name not in queries:
        raise InputError(f"There is no query {args.name}; 'tieout list' shows them all")
    _write_or_show(queries[args.name](build_session(), args.data_dir), args)


def _list(_args: argparse.Namespace) -> None:
    """Show the named queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name}: {query.__doc__}")


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.format(args.format).options(
            **_FORMATS[args.format].write_options
        ).save(args.output)
    else:
        df.show(truncate=40)
