"""Run the warehouse's jobs and queries. Any job can be run again after a failure."""

import argparse
import datetime as dt
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from fundstrata.advisors.backfill import backfill_firms, backfill_quintiles
from fundstrata.advisors.extracts import load_extracts, summarize_loaded_months
from fundstrata.catalog import all_queries
from fundstrata.crm.archive import archive_versions
from fundstrata.crm.objects import STANDARD_OBJECTS, CrmObject
from fundstrata.crm.replication import replica_sizes, replicate_all
from fundstrata.feed.fetch import RECORDED_REPLIES
from fundstrata.feed.refresh import refresh_endpoint
from fundstrata.feed.registry import LOADED_DOMAINS
from fundstrata.feed.stages import raise_on_failure
from fundstrata.marketing.replication import replicate_objects
from fundstrata.plans import daily, monthly, setup
from fundstrata.session import build_session
from fundstrata.sources.files import Folder
from fundstrata.sources.inputs import read_input
from fundstrata.warehouse import Warehouse

# Status tables have a row per table or month, so they are shown whole.
_MAX_DISPLAY_ROWS = 1_000_000


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query over a folder of input tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create missing tables and views, and merge the declared endpoints into the registry."""
    warehouse = Warehouse(spark, args.root)
    tables = setup.set_up_warehouse(
        warehouse, read_input(spark, args.data, "endpoint_registry"), args.replicas
    )
    setup.build_inventory(warehouse, tables).orderBy("object_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Call every active endpoint, then load bronze, update history and report failures."""
    warehouse = Warehouse(spark, args.root)
    calls = daily.build_due_calls(warehouse.registry.read(), args.started_at)
    source = pkgutil.resolve_name(args.source)
    _finish_feed(
        warehouse,
        daily.run_feed_days(
            warehouse, [args.started_at.date()], calls, source, args.domains
        ),
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the daily job over recorded calls instead of the live service."""
    warehouse = Warehouse(spark, args.root)
    calls = read_input(spark, args.data, "feed_calls")
    _finish_feed(
        warehouse,
        daily.run_feed_days(
            warehouse, args.days, calls, RECORDED_REPLIES, args.domains
        ),
    )


def _finish_feed(warehouse: Warehouse, results: list) -> None:
    daily.feed_status(warehouse).orderBy("target_table").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    raise_on_failure(results)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one endpoint's bronze table and history from its landed files."""
    results = raise_on_failure(
        refresh_endpoint(Warehouse(spark, args.root), args.table)
    )
    if not results:
        raise ValueError(f"No active endpoint delivers into {args.table}.")
    for table, status, reason in results:
        print(table.folder, status, reason or "")


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL query over the stored tables and views, or list their names."""
    names = Warehouse(spark, args.root).attach()
    if args.statement:
        spark.sql(args.statement).show(args.rows, truncate=False)
    else:
        print(*sorted(names), sep="\n")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold merged batches into their tables, which makes reading them cheaper."""
    print(*Warehouse(spark, args.root).compact(args.min_batches), sep="\n")


def _crm(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new pulls of the CRM objects into their version histories."""
    warehouse = Warehouse(spark, args.root)
    folders = Folder(spark, args.pulls).names()
    objects = _filter_available_objects(
        args.objects, lambda crm: crm.name in folders, "pulls"
    )
    replicate_all(
        warehouse,
        {crm: spark.read.parquet(f"{args.pulls}/{crm.name}") for crm in objects},
    )
    replica_sizes(warehouse, objects).orderBy("object_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move old versions from the CRM replicas to their archives."""
    warehouse = Warehouse(spark, args.root)
    objects = _filter_available_objects(
        args.objects, lambda crm: warehouse.crm_replica(crm.name).exists(), "replica"
    )
    for crm in objects:
        archive_versions(
            warehouse.crm_replica(crm.name),
            warehouse.crm_archive(crm.name),
            crm.key,
            args.closed_before,
        )
    replica_sizes(warehouse, objects).orderBy("object_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _filter_available_objects(
    objects: Sequence[CrmObject], has: Callable[[CrmObject], bool], what: str
) -> list[CrmObject]:
    found = [crm for crm in objects if has(crm)]
    if not found:
        raise FileNotFoundError(f"None of the CRM objects has any {what}.")
    for crm in objects:
        if crm not in found:
            logging.getLogger(__name__).warning(
                "Skipped %s: it has no %s", crm.name, what
            )
    return found


def _marketing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert new syncs of the marketing objects into their latest-state tables."""
    replicate_objects(
        Warehouse(spark, args.root), read_input(spark, args.data, "marketing_extracts")
    )


def _vendor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the vendor's new advisor files."""
    warehouse = Warehouse(spark, args.root)
    load_extracts(warehouse, args.documents)
    summarize_loaded_months(warehouse).orderBy("extract_name", "as_of_date").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _monthly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the latest month in the three campaign marts."""
    warehouse = Warehouse(spark, args.root)
    if args.data:
        inputs = monthly.CampaignInputs.from_folder(spark, args.data)
    else:
        inputs = monthly.CampaignInputs.from_warehouse(warehouse)
    monthly.run_campaign(warehouse, inputs)
    monthly.mart_row_counts(warehouse).orderBy("mart", "as_of_date", "quintile").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the past firm attributes and all segments' quintiles for every delivered month."""
    warehouse = Warehouse(spark, args.root)
    inputs = monthly.CampaignInputs.from_folder(spark, args.data)
    backfill_firms(warehouse, inputs.vehicle, inputs.accounts, inputs.record_types)
    backfill_quintiles(warehouse, inputs.vehicle)


def _instant(text: str) -> dt.datetime:
    given = dt.datetime.fromisoformat(text)
    return (
        given.astimezone(dt.timezone.utc)
        if given.tzinfo
        else given.replace(tzinfo=dt.timezone.utc)
    )


def _crm_objects(path: str) -> list[CrmObject]:
    entries = json.loads(Path(path).read_text(encoding="utf-8"))
    lists = ("columns", "ties")
    return [
        CrmObject(**entry | {name: tuple(entry.get(name, ())) for name in lists})
        for entry in entries
    ]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundstrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(run=None)

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        described = {
            "root": "the warehouse's storage root",
            "data": "a folder of input tables",
            "pulls": "a folder with a Parquet subfolder of raw pulls per object",
            "documents": "the folder that the vendor's CSV files are uploaded to",
        }
        sub = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(f"--{path}", required=True, help=described[path])
        return sub

    query = command(_query, "data")
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the listed queries"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; else its first rows are shown",
    )
    command(_setup, "root", "data").add_argument(
        "--replicas", nargs="+", default=[], help="CRM replicas to archive"
    )
    live = command(_daily, "root")
    replay = command(_replay, "root", "data")
    live.add_argument("--source", required=True, help="a Source object, as module:name")
    live.add_argument(
        "--started-at",
        required=True,
        type=_instant,
        help="the run's time; repeat it to resume",
    )
    replay.add_argument(
        "--days",
        required=True,
        nargs="+",
        type=dt.date.fromisoformat,
        help="UTC days to run",
    )
    for feed_run in (live, replay):
        feed_run.add_argument(
            "--domains", nargs="+", default=LOADED_DOMAINS, help="the domains to load"
        )
    command(_refresh, "root").add_argument(
        "--table", required=True, help="the endpoint's target table"
    )
    sql = command(_sql, "root")
    sql.add_argument("statement", nargs="?", help="a query in Spark SQL")
    sql.add_argument("--rows", type=int, default=20, help="how many rows to show")
    command(_compact, "root").add_argument(
        "--min-batches", type=int, default=10, help="leave tables with fewer alone"
    )
    crm = command(_crm, "root", "pulls")
    archive = command(_archive, "root")
    archive.add_argument(
        "--closed-before", required=True, type=dt.date.fromisoformat, help="a UTC day"
    )
    for crm_job in (crm, archive):
        crm_job.add_argument(
            "--objects",
            type=_crm_objects,
            default=STANDARD_OBJECTS,
            help="a JSON file of settings",
        )
    command(_marketing, "root", "data")
    command(_vendor, "root", "documents")
    command(_monthly, "root").add_argument(
        "--data", help="a folder of input tables; else the warehouse's own"
    )
    command(_backfill, "root", "data")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run its command."""
    args = _build_parser().parse_args(arguments)
    if args.run is None:
        for name, query in all_queries().items():
            print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("fundstrata").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
