"""Warehouse layout: the tables, views and landing zone under a storage root."""

import json
import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from fundstrata.functions.names import quote_identifier
from fundstrata.operators.history import history_union
from fundstrata.operators.upserts import OPEN_VERSIONS
from fundstrata.session import run_concurrently, scratch_path
from fundstrata.sources.files import Folder
from fundstrata.sources.schemas import SUMMARY_FILE
from fundstrata.sources.tables import Table
from fundstrata.sources.views import history_sql, table_sql

_OBJECT_PREFIX = "object-"

# Tables in these areas use their unprefixed name in SQL. All others are named after their full relative path.
_PLAINLY_NAMED = ("control", "marts", "crm", "vendor", "rollups")
_PATH_NAMED = ("bronze", "history", "key_rules", "current", "marketing", "typed")


@dataclass(frozen=True)
class Warehouse:
    """The tables, views and landing zone of one environment. Jobs create them on demand."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, name: str, slice_by: str | None = None) -> Table:
        """Return the table at the given path relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", slice_by)

    @property
    def landing(self) -> str:
        """The landing zone path for feed files."""
        return f"{self.root}/landing"

    @property
    def registry(self) -> Table:
        """The feed's endpoints with their settings and extraction cursors."""
        return self.table("control/registry")

    @property
    def audit_log(self) -> Table:
        """The audit log, with one row per endpoint call regardless of outcome."""
        return self.table("control/audit_log")

    @property
    def call_outcomes(self) -> Table:
        """The outcome and landed output of each call. Calls recorded here are never repeated."""
        return self.table("control/call_outcomes")

    @property
    def failure_report(self) -> Table:
        """The daily report of failed and skipped endpoints."""
        return self.table("control/failure_report", "report_day")

    @property
    def alert_state(self) -> Table:
        """The table recording whether each day's failures trigger the alert."""
        return self.table("control/alert_state", "alert_day")

    def bronze(self, name: str) -> Table:
        """Return an append-only bronze table of records ingested from files."""
        return self.table(f"bronze/{name}")

    def advisor_extract(self, name: str) -> Table:
        """Return the bronze table for one of the vendor's advisor extracts."""
        return self.table(f"vendor/{name}", "as_of_date")

    @property
    def vendor_files(self) -> Table:
        """Every file version seen in the document folder, with its extract (null if the file was skipped)."""
        return self.table("control/vendor_files")

    def history(self, name: str) -> Table:
        """Return a feed's history table, partitioned into open and closed versions."""
        return self.table(f"history/{name}", OPEN_VERSIONS)

    def key_rules(self, name: str) -> Table:
        """Return the table of a feed's failure counts per key rule, run and file date."""
        return self.table(f"key_rules/{name}")

    def mart(self, name: str) -> Table:
        """Return a mart table with one replaceable partition per ``as_of_date``."""
        return self.table(f"marts/{name}", "as_of_date")

    def crm_replica(self, name: str) -> Table:
        """Return the live version history table of a CRM object."""
        return self.table(f"crm/{name}")

    def crm_archive(self, name: str) -> Table:
        """Return the table of closed versions archived from a CRM replica."""
        return self.table(f"crm/{name}_history")

    def marketing_object(self, name: str) -> Table:
        """Return the current-state table of a marketing object."""
        return self.table(f"marketing/{_OBJECT_PREFIX}{quote(name, safe='')}")

    def marketing_objects(self) -> list[str]:
        """List the names of the marketing objects replicated so far."""
        folders = Folder(self.spark, f"{self.root}/marketing").names(
            f"{_OBJECT_PREFIX}*"
        )
        names = [unquote(folder.removeprefix(_OBJECT_PREFIX)) for folder in folders]
        return [name for name in names if self.marketing_object(name).exists()]

    def define_history_view(self, name: str, replica: str) -> None:
        """Persist the definition of a view over a CRM replica and its archive."""
        self._views.write_bytes(
            f"{name}.json", json.dumps({"replica": replica}).encode()
        )

    def views(self) -> list[str]:
        """List the names of the stored views."""
        return [name.removesuffix(".json") for name in self._views.names("*.json")]

    def view(self, name: str) -> DataFrame:
        """Read a stored view over the current snapshots of its tables."""
        replica = self._replica_of(name)
        return history_union(
            self.crm_archive(replica).read(), self.crm_replica(replica).read()
        )

    def stored_tables(
        self, areas: Sequence[str] = (*_PLAINLY_NAMED, *_PATH_NAMED, "state")
    ) -> dict[str, Table]:
        """Return the tables under the given top-level folders, keyed by path relative to the root."""
        root = Folder(self.spark, self.root)
        area_glob = f"{{{','.join(areas)}}}"
        summary_paths = [
            *root.paths(f"{area_glob}/*/{SUMMARY_FILE}"),
            *root.paths(f"{area_glob}/*/*/{SUMMARY_FILE}"),
        ]
        return {
            path: self.table(path) for path in map(posixpath.dirname, summary_paths)
        }

    def attach(self) -> list[str]:
        """Register all stored tables and views as temporary views and return their names.

        ``marts/campaign_overall`` becomes ``campaign_overall``, and ``history/deals/buyouts`` becomes
        ``history_deals_buyouts``. No data is copied or modified, and each query sees the latest commit
        from any writer. Call this again to pick up new tables or schema changes.
        """
        tables = {
            _sql_name(path): table
            for path, table in self.stored_tables(
                [*_PLAINLY_NAMED, *_PATH_NAMED]
            ).items()
        }
        columns = {
            name: col_names
            for name, table in tables.items()
            if (col_names := table.state().schema.names)
        }
        history_views = {
            name: history_sql(
                replica,
                columns[replica],
                f"{replica}_history",
                columns[f"{replica}_history"],
            )
            for name, replica in (
                (name, self._replica_of(name)) for name in self.views()
            )
        }
        for views in (
            {name: table_sql(tables[name]) for name in columns},
            history_views,
        ):
            statements = (
                f"CREATE OR REPLACE TEMPORARY VIEW {quote_identifier(name)} AS {sql}"
                for name, sql in views.items()
            )
            run_concurrently(self.spark, self.spark.sql, statements)
        return [*columns, *history_views]

    def compact(self, min_batches: int = 1) -> list[str]:
        """Compact all tables with at least ``min_batches`` delta folders and return their paths."""
        eligible = {
            path: table
            for path, table in self.stored_tables().items()
            if len(table.state().merged) >= min_batches
        }
        run_concurrently(self.spark, Table.compact, eligible.values())
        return list(eligible)

    def _replica_of(self, view: str) -> str:
        return json.loads(self._views.read_bytes(f"{view}.json"))["replica"]

    @property
    def _views(self) -> Folder:
        return Folder(self.spark, f"{self.root}/views")


def _sql_name(path: str) -> str:
    area, _, name = path.partition("/")
    return (
        name
        if area in _PLAINLY_NAMED
        else f"{area}_{name.removeprefix(_OBJECT_PREFIX).replace('/', '_')}"
    )
