"""Command-line interface. Run with ``python -m starmart <command>`` or ``spark-submit``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import QUERIES
from starmart.marketplace import Marketplace
from starmart.plans.comparison import compare_builds
from starmart.plans.etl import run_etl
from starmart.plans.intake import describe_exports, quarantine_malformed
from starmart.plans.publishing import attach_star, export_star, publish_star
from starmart.plans.report_suite import build_chart_data, run_reports
from starmart.plans.resumable import build_resumably
from starmart.plans.upkeep import (
    MERGE_JOBS,
    STREAMING_JOBS,
    run_merge,
    run_refresh,
    run_stream,
)
from starmart.runtime import start_session
from starmart.sources.csv_folder import describe_folder, preview_folder
from starmart.sources.warehouse import Warehouse

DATABASE_ENV_VAR = "STARMART_DATABASE"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmart").setLevel(logging.INFO)
    spark = start_session(f"starmart {args.command}")
    args.run(spark, args).show(args.rows, truncate=args.width)


def _etl(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the star schema from nine CSV exports, save it as CSV and publish it."""
    warehouse = Warehouse(spark, args.database, args.database_location)
    lexicon = spark.read.parquet(args.lexicon) if args.lexicon else None
    files = dict(args.file)
    result = run_etl(
        spark, args.exports, args.output, warehouse, lexicon, files, args.quarantine
    )
    return result.summary(spark)


def _recognize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Identify each CSV file's source table from its header and count its records."""
    return describe_exports(spark, args.exports)


def _screen(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine records in the CSV exports that have too many or too few fields."""
    return quarantine_malformed(spark, args.exports, args.quarantine)


def _attach(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Attach a published warehouse, and describe its tables or run SQL on them."""
    tables = attach_star(Warehouse(spark, args.database, args.location))
    return spark.sql(args.sql) if args.sql else tables


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the keys that differ between two Parquet builds of the star schema."""
    return compare_builds(spark, args.old, args.new)


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the star schema from Parquet inputs and save it as CSV."""
    return export_star(spark, args.tables, args.output)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build the star schema from Parquet inputs and publish it to the warehouse."""
    return publish_star(
        spark, args.tables, Warehouse(spark, args.database, args.database_location)
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the star schema as Parquet, resuming an interrupted run if there is one."""
    star = Marketplace.from_parquet(spark, args.tables).star()
    return build_resumably(spark, star, args.output, args.build_id)


def _reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the data for all business charts from a star schema saved as CSV."""
    return build_chart_data(run_reports(spark, args.star, args.output))


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the tables, columns and inferred types in a folder of CSV files."""
    return describe_folder(spark, args.folder)


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the first five records of every CSV table in a folder."""
    return preview_folder(spark, args.folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query."""
    query = QUERIES[args.name]
    options = {"quarantine_dir": args.quarantine} if args.quarantine else {}
    if not options.keys() <= inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} keeps no quarantine")
    result = query(spark, args.tables, **options)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge one batch of all exports into a stored star schema."""
    return run_refresh(spark, args.batch, args.batch_id, args.store)


def _merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge one batch of new rows into a stored table."""
    return run_merge(
        spark, args.name, args.batch, args.batch_id, args.store, args.tables
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job that updates a stored result from new input files."""
    return run_stream(spark, args.name, args.inbox, args.store, args.tables, args.every)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starmart", description="Marketplace warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    tables_help = "folder of <table>.parquet inputs"
    exports_help = "folder of the nine CSV exports, under any names"

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--rows", type=int, default=60, help="rows of the result to print"
        )
        subparser.add_argument(
            "--width", type=int, default=100, help="characters to print per value"
        )
        subparser.set_defaults(run=handler)
        return subparser

    etl = add_command("etl", _etl)
    etl.add_argument("exports", help=exports_help)
    etl.add_argument("output", help="folder for the star schema as CSV")
    etl.add_argument(
        "--lexicon", help="Parquet sentiment lexicon (default: the built-in one)"
    )
    etl.add_argument(
        "--file",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "FILE"),
        help="name an export's file where the headers leave a doubt",
    )
    etl.add_argument(
        "--quarantine", help="folder for malformed records (default: they fail)"
    )

    add_command("recognize", _recognize).add_argument("exports", help=exports_help)
    screen = add_command("screen", _screen)
    screen.add_argument("exports", help=exports_help)
    screen.add_argument("quarantine", help="folder for the malformed records")

    export = add_command("export", _export)
    export.add_argument("tables", help=tables_help)
    export.add_argument("output", help="folder for the star schema as CSV")

    publish = add_command("publish", _publish)
    publish.add_argument("tables", help=tables_help)
    attach = add_command("attach", _attach)
    attach.add_argument("location", help="the warehouse's folder")
    attach.add_argument(
        "--sql", help="a statement to run once the tables have their names"
    )
    for warehouse_parser in (etl, publish, attach):
        warehouse_parser.add_argument(
            "--database",
            default=os.environ.get(DATABASE_ENV_VAR, "starmart"),
            help=f"warehouse database (default: ${DATABASE_ENV_VAR}, else starmart)",
        )
    for publishing_parser in (etl, publish):
        publishing_parser.add_argument(
            "--database-location", help="the warehouse's folder"
        )

    compare = add_command("compare", _compare)
    compare.add_argument("old", help="the output folder of an earlier build")
    compare.add_argument("new", help="the output folder of a later build")

    build = add_command("build", _build)
    build.add_argument("tables", help=tables_help)
    build.add_argument("output", help="folder for the star schema as Parquet")
    build.add_argument(
        "--build-id", required=True, help="names the input; repeat it to resume"
    )

    reports = add_command("reports", _reports)
    reports.add_argument("star", help="the output folder of etl or export")
    reports.add_argument("output", help="folder for one CSV table per report")

    add_command("explore", _explore).add_argument("folder")
    add_command("preview", _preview).add_argument("folder")

    query = add_command("query", _query)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("tables", help=tables_help)
    query.add_argument(
        "--quarantine", help="folder for the rows that the query sets aside"
    )
    query.add_argument("--output", help="new folder for the whole result as Parquet")

    merge = add_command("merge", _merge)
    merge.add_argument("name", choices=MERGE_JOBS)
    merge.add_argument("--tables", help=f"{tables_help}, from which dim_order starts")
    for batch_parser in (merge, add_command("refresh", _refresh)):
        batch_parser.add_argument(
            "batch", help="folder with the batch's rows as <table>.parquet"
        )
        batch_parser.add_argument("store", help="folder in which the result is kept")
        batch_parser.add_argument(
            "--batch-id", required=True, help="an id seen before changes nothing"
        )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "inbox", help="folder with a subfolder of Parquet files per table"
    )
    stream.add_argument("store", help="folder of the job's progress and result")
    stream.add_argument(
        "--tables", help=f"{tables_help}, for the static orders or lexicon"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser
