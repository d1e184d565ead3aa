"""Command-line interface with one subcommand per job. All jobs share a `--root` directory."""

import argparse
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from priceloom import files
from priceloom.jobs.checks import check_warehouse
from priceloom.jobs.dashboard import market_dashboard
from priceloom.jobs.export import EXTRACTS, export_extracts
from priceloom.jobs.gate import gate_summary, publish_gated
from priceloom.jobs.landing import ingest, read_raw_feeds
from priceloom.jobs.refresh import Folders, refresh
from priceloom.jobs.report import write_report
from priceloom.jobs.warehouse import (
    build_warehouse,
    open_warehouse,
    profile_tables,
    register_tables,
)
from priceloom.operators.reshape import create_literal_df
from priceloom.plans.quality import Thresholds
from priceloom.plans.serving import DEFAULT_FROM_YEAR
from priceloom.rules import MARKET
from priceloom.session import build_session
from priceloom.sources.divisions import standard_divisions
from priceloom.sources.responses import read_snapshot_files
from priceloom.sources.tables import DATASETS, Inputs
from priceloom.storage.tables import NotPublishedError, TableStore
from priceloom.streaming import monitors, tables

CHECKS_FAILED_EXIT_CODE = 1
NOT_PUBLISHED_EXIT_CODE = 3
MISSING_FEEDS_EXIT_CODE = 4

# Maps each stream name to its start function and input tables.
STREAMS = {
    "landing": (monitors.maintain_landing, ["api_responses"]),
    "clean-states": (tables.maintain_clean_states, ["cpi_state"]),
    "fuel-monthly": (tables.maintain_fuel_monthly, ["fuelprice"]),
    "latest-inflation": (tables.maintain_latest_inflation, ["cpi_state"]),
    "transport-vs-fuel": (
        tables.maintain_transport_vs_fuel,
        ["cpi_headline", "fuelprice"],
    ),
    "price-alerts": (monitors.raise_price_alerts, ["fuelprice"]),
    "load-monitor": (monitors.monitor_load, ["cpi_state"]),
}


def _load_divisions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return (
        Inputs(spark, args.inputs).read("divisions")
        if args.inputs
        else standard_divisions(spark)
    )


def _load_responses(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.inputs:
        return Inputs(spark, args.inputs).read("api_responses")
    return read_snapshot_files(spark, args.downloads, args.market)


def _load_thresholds(spark: SparkSession, args: argparse.Namespace) -> Thresholds:
    return (
        Thresholds.from_toml(files.read_text(spark, args.thresholds))
        if args.thresholds
        else Thresholds()
    )


def _named_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    try:
        query = pkgutil.resolve_name(f"priceloom.queries.{name}")
        inspect.signature(query).bind(spark=None, data_dir=None)
    except (ImportError, AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not a query of priceloom.queries"
        ) from error
    return query


def _land(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> int:
    """Keep each feed's newest good response as its snapshot. Exits with 4 if a market's feed is left without any."""
    responses = _load_responses(spark, args)
    markets = (
        responses if args.inputs else create_literal_df(spark, [{MARKET: args.market}])
    )
    report = ingest(responses, markets, folders.landing, args.dataset)
    report.feeds.groupBy("dataset_id", "status").count().show()
    if report.failed:
        print("Feeds without a snapshot:")
        report.missing().orderBy(MARKET, "dataset_id").show(args.rows)
    return MISSING_FEEDS_EXIT_CODE if report.failed else 0


def _build(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """Rebuild the warehouse from the feed tables in --inputs, or else from the landed snapshots."""
    from_landing = args.from_landing or not args.inputs
    feeds = (
        read_raw_feeds(spark, folders.landing)
        if from_landing
        else Inputs(spark, args.inputs).feeds()
    )
    build_warehouse(
        feeds, _load_divisions(spark, args), folders.warehouse, args.load_id
    )
    profile_tables(open_warehouse(spark, folders.warehouse)).orderBy(
        "layer", "table_name"
    ).show(truncate=False)


def _check(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> int:
    """Run the post-load checks. Exits with 1 if any market fails one."""
    failed = check_warehouse(
        spark, folders.warehouse, folders.checks, _load_thresholds(spark, args)
    ).filter("NOT passed")
    failed.groupBy("check_name").agg(count("*").alias("markets_failing")).orderBy(
        "check_name"
    ).show(truncate=False)
    return 0 if failed.isEmpty() else CHECKS_FAILED_EXIT_CODE


def _gate(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> int:
    """Publish the warehouse's marts below served/, for the markets that got no worse. Exits with 1 if any is held."""
    candidate = open_warehouse(spark, folders.warehouse)
    served_dir = files.join(args.root, "served")
    held_markets = gate_summary(
        publish_gated(candidate, served_dir, _load_thresholds(spark, args))
    ).filter("decision = 'held'")
    held_markets.orderBy(MARKET).show(args.rows, truncate=False)
    return 0 if held_markets.isEmpty() else CHECKS_FAILED_EXIT_CODE


def _report(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """Publish the findings and the data of their charts."""
    write_report(spark, folders.warehouse, folders.report).show(truncate=False)


def _export(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """Publish the CSV extracts and print their folders."""
    export_extracts(spark, folders.warehouse, folders.extracts).show()
    for extract in EXTRACTS:
        print(extract.name, files.join(folders.extracts, extract.name))


def _refresh(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """Land, build, check, report and export in one run."""
    responses = _load_responses(spark, args)
    divisions = _load_divisions(spark, args)
    refresh(
        responses, divisions, folders, _load_thresholds(spark, args), args.load_id
    ).show(truncate=False)


def _dashboard(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """Print the views of one market's dashboard."""
    views = market_dashboard(
        open_warehouse(spark, folders.warehouse),
        args.market,
        args.division,
        args.from_year,
    )
    for name, view in views.items():
        print(name)
        view.show(args.rows, truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """Run Spark SQL on the warehouse, whose tables are named as in marts.cpi_yoy_national."""
    register_tables(open_warehouse(spark, folders.warehouse))
    spark.sql(args.statement).show(args.rows, truncate=False)


def _query(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """Answer one question straight from the input tables and publish the result below queries/."""
    name = args.query.__name__
    result = TableStore(spark, files.join(args.root, "queries", name)).replace(
        name, args.query(spark, args.inputs)
    )
    result.show(args.rows, truncate=False)


def _stream(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """Run one streaming job, resuming from its checkpoint."""
    start_stream, sources = STREAMS[args.name]
    output_dir = (
        folders.landing
        if args.name == "landing"
        else files.join(args.root, "streams", args.name)
    )
    start_stream(
        *map(Inputs(spark, args.inputs).stream, sources), output_dir, args.every
    ).awaitTermination()


def _unused(spark: SparkSession, args: argparse.Namespace, folders: Folders) -> None:
    """List the paths of one store that a retention job may delete while no job is running."""
    for path in TableStore(spark, files.join(args.root, args.store)).unused_paths(
        args.keep
    ):
        print(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="priceloom", description="Run the price warehouse's jobs."
    )
    parser.add_argument(
        "--root", required=True, help="the folder below which every stage publishes"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    land_parser = add_command("land", _land)
    build_parser = add_command("build", _build)
    check_parser = add_command("check", _check)
    gate_parser = add_command("gate", _gate)
    add_command("report", _report)
    add_command("export", _export)
    refresh_parser = add_command("refresh", _refresh)
    dashboard_parser = add_command("dashboard", _dashboard)
    sql_parser = add_command("sql", _sql)
    query_parser = add_command("query", _query)
    stream_parser = add_command("stream", _stream)
    unused_parser = add_command("unused", _unused)

    for command_parser in (land_parser, refresh_parser):
        source_group = command_parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--inputs", help="the folder of input tables")
        source_group.add_argument(
            "--downloads", help="a folder of one market's <dataset>.json[.gz] files"
        )
        command_parser.add_argument(
            "--market", type=int, default=1, help="the market of --downloads"
        )
    for command_parser in (build_parser, refresh_parser):
        command_parser.add_argument(
            "--load-id", help="a name under which a stopped build can be resumed"
        )
    for command_parser in (check_parser, gate_parser, refresh_parser):
        command_parser.add_argument(
            "--thresholds", help="a TOML file with limits that differ from the defaults"
        )
    for command_parser in (query_parser, stream_parser):
        command_parser.add_argument(
            "--inputs", required=True, help="the folder of input tables"
        )
    for command_parser in (
        land_parser,
        gate_parser,
        dashboard_parser,
        sql_parser,
        query_parser,
    ):
        command_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
    land_parser.add_argument(
        "--dataset", choices=DATASETS, help="land only this dataset"
    )
    build_parser.add_argument("--inputs", help="the folder of input tables")
    build_parser.add_argument(
        "--from-landing",
        action="store_true",
        help="take only the divisions from --inputs",
    )
    dashboard_parser.add_argument("market", type=int)
    dashboard_parser.add_argument(
        "--division", action="append", help="a division's name; may be repeated"
    )
    dashboard_parser.add_argument(
        "--from-year",
        type=int,
        default=DEFAULT_FROM_YEAR,
        help="the first year of the history",
    )
    sql_parser.add_argument("statement")
    query_parser.add_argument(
        "query",
        type=_named_query,
        help="its module and name, such as audits.series_month_gaps",
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    unused_parser.add_argument(
        "store", help="a folder below the root, such as 'warehouse'"
    )
    unused_parser.add_argument(
        "--keep", type=int, default=2, help="how many versions stay readable"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("priceloom").setLevel(logging.INFO)
    try:
        return args.run(build_session(), args, Folders.below(args.root)) or 0
    except NotPublishedError as error:
        print(error, file=sys.stderr)
        return NOT_PUBLISHED_EXIT_CODE
