"""Build an SCD Type 2 history table for each keyed endpoint from its bronze change feed or snapshots.

Each history has a companion table counting the records dropped by its key rules. Both track the last bronze batch
applied, so scheduled and streaming runs can alternate without applying a batch twice.
"""

import json
import zlib
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count_if, lit

from fundstrata.feed.registry import LOADED_DOMAINS, FeedTable, feed_tables
from fundstrata.feed.stages import LOADED, StageResult, TableSkipped, run_stage
from fundstrata.functions.names import column
from fundstrata.functions.numbers import zero_if_null
from fundstrata.operators import upserts
from fundstrata.operators.frames import distinct_dates, local_frame, union_all
from fundstrata.operators.history import FeedLayout
from fundstrata.operators.quality import key_rule_report
from fundstrata.session import run_concurrently
from fundstrata.sources.tables import BATCH, Table
from fundstrata.streaming.batches import run_available
from fundstrata.streaming.files import SOURCE_FILE, feed_columns
from fundstrata.warehouse import Warehouse

ACTION_HEADER = "ACTION"
RULE_COUNTS_SCHEMA = "snapshot_date date, rule_name string, failed_rows bigint, dropped_rows bigint, kept_rows bigint"


def _value_headers(table: FeedTable, columns: dict[str, str]) -> list[str]:
    return sorted(columns.keys() - {*table.keys, ACTION_HEADER})


def _layout(table: FeedTable, columns: dict[str, str]) -> FeedLayout:
    """Build the layout. File name, not load time, breaks same-day ties, so history is independent of batching."""
    missing_keys = [key for key in table.keys if key not in columns]
    if missing_keys:
        raise TableSkipped(f"its files lack the key columns {missing_keys}")
    return FeedLayout(
        keys=tuple(columns[key] for key in dict.fromkeys(table.keys)),
        values=tuple(columns[header] for header in _value_headers(table, columns)),
        action=columns.get(ACTION_HEADER) if table.is_incremental else None,
        arrival=(SOURCE_FILE,),
    )


@dataclass(frozen=True)
class _Flow:
    """The bronze-to-history pipeline for one endpoint. A change in ``settings`` forces a full rebuild."""

    table: FeedTable
    layout: FeedLayout
    settings: list
    bronze: Table
    history: Table
    rule_counts: Table

    @classmethod
    def of(cls, warehouse: Warehouse, table: FeedTable) -> "_Flow":
        bronze = warehouse.bronze(table.folder)
        if table.shared:
            raise TableSkipped("several active endpoints deliver into it")
        if not bronze.exists():
            raise TableSkipped("it has no bronze table")
        layout = _layout(table, feed_columns(bronze))
        settings = [bronze.state().rewritten, table.is_incremental, *layout.keys]
        return cls(
            table,
            layout,
            settings,
            bronze,
            warehouse.history(table.folder),
            warehouse.key_rules(table.folder),
        )

    def advance(self, read_after: Callable[[int], DataFrame], batch: int) -> None:
        """Update the history and rule counts to bronze ``batch``. ``read_after(n)`` returns the rows after batch n."""

        def update_target(step: tuple[Table, Callable]) -> None:
            target, apply_rows = step
            progress = target.progress()
            last_batch = (
                progress["bronze_batch"]
                if progress.get("settings") == self.settings
                else 0
            )
            if last_batch < batch:
                apply_rows(
                    read_after(last_batch),
                    not last_batch,
                    {"bronze_batch": batch, "settings": self.settings},
                )

        run_concurrently(
            self.bronze.spark,
            update_target,
            [(self.rule_counts, self._count), (self.history, self._merge)],
        )

    def _count(self, new_rows: DataFrame, is_full_load: bool, progress: dict) -> None:
        counts = key_rule_report(
            new_rows,
            self.layout.keys,
            [self.layout.date],
            names=dict.fromkeys(self.table.keys),
        )
        write = self.rule_counts.overwrite if is_full_load else self.rule_counts.append
        write(counts.drop("passed_rows"), progress)

    def _merge(self, new_rows: DataFrame, is_full_load: bool, progress: dict) -> None:
        history, layout = self.history, self.layout
        rows = new_rows if is_full_load else self.bronze.read()
        if self.table.is_incremental and is_full_load:
            upserts.rebuild_from_changes(history, rows, layout, progress)
        elif self.table.is_incremental:
            upserts.merge_changes(history, rows, new_rows, layout, progress)
        else:
            last_applied_date = (
                None if is_full_load else upserts.last_applied_snapshot(history)
            )
            new_dates = (
                distinct_dates(new_rows, layout.date) if last_applied_date else []
            )
            if new_dates and new_dates[0] > last_applied_date:
                upserts.apply_snapshots(history, new_rows, layout, new_dates, progress)
            else:
                upserts.rebuild_from_snapshots(
                    history, rows, layout, distinct_dates(rows, layout.date), progress
                )


def update_history(warehouse: Warehouse, table: FeedTable) -> None:
    """Apply unprocessed bronze rows to a table's history and key-rule counts.

    The result always matches a full rebuild. A rebuild runs only when a merge cannot guarantee that: the keys
    or load mode changed, bronze was refreshed, or a snapshot is not newer than the last one applied.
    """
    flow = _Flow.of(warehouse, table)
    flow.advance(flow.bronze.read_appended, flow.bronze.version())


def update_histories(
    warehouse: Warehouse, domains: Collection[str] | None = LOADED_DOMAINS
) -> list[StageResult]:
    """Update the history of every endpoint in the given domains that has key columns and a load mode."""
    keyed_tables = [
        table for table in feed_tables(warehouse.registry.read(), domains) if table.keys
    ]
    return run_stage(warehouse.spark, partial(update_history, warehouse), keyed_tables)


def stream_histories(
    warehouse: Warehouse, domains: Collection[str] | None = LOADED_DOMAINS
) -> list[StageResult]:
    """Stream all available bronze rows into the history of each keyed incremental endpoint, then stop."""

    def stream_table(table: FeedTable) -> None:
        flow = _Flow.of(warehouse, table)

        def merge_batch(rows: DataFrame, _batch_id: int) -> None:
            max_batch = rows.agg(zero_if_null(F.max(BATCH))).first()[0]
            flow.advance(
                lambda last_batch: rows.filter(col(BATCH) > last_batch).drop(BATCH),
                max_batch,
            )

        # The checkpoint path includes a hash of the settings, so changing them restarts the stream from scratch.
        checkpoint = f"{flow.history.path}/_stream/{zlib.crc32(json.dumps(flow.settings).encode()):08x}"
        run_available(flow.bronze.read_stream(), checkpoint, merge_batch)

    tables = feed_tables(warehouse.registry.read(), domains)
    return run_stage(
        warehouse.spark,
        stream_table,
        [table for table in tables if table.keys and table.is_incremental],
    )


def _loaded_tables(results: Sequence[StageResult]) -> list[FeedTable]:
    return [result.table for result in results if result.status == LOADED]


def all_versions(warehouse: Warehouse, results: Sequence[StageResult]) -> DataFrame:
    """Union the updated history tables, formatting each version's key and non-null values as strings."""
    schema = "target_table string, record_key string, record_values string, start_at date, end_at date"
    version_dfs = [local_frame(warehouse.spark, [], schema)]
    for table in _loaded_tables(results):
        columns = feed_columns(warehouse.bronze(table.folder))
        values = [
            concat(lit(f"{name}="), column(columns[name]))
            for name in _value_headers(table, columns)
        ]
        versions = warehouse.history(table.folder).read()
        version_dfs.append(
            versions.select(
                lit(table.name).alias("target_table"),
                concat_ws("|", *(column(columns[key]) for key in table.keys)).alias(
                    "record_key"
                ),
                concat_ws("|", *values).alias("record_values"),
                "start_at",
                "end_at",
            )
        )
    return union_all(version_dfs)


def key_rule_summary(warehouse: Warehouse, results: Sequence[StageResult]) -> DataFrame:
    """Sum the stored counts by updated table, file date and key rule, adding that day's versions opened and closed."""
    spark = warehouse.spark
    day_keys = ["target_table", "snapshot_date"]
    count_dfs = [local_frame(spark, [], f"target_table string, {RULE_COUNTS_SCHEMA}")]
    period_dfs = [
        local_frame(spark, [], "target_table string, start_at date, end_at date")
    ]
    for table in _loaded_tables(results):
        table_name = lit(table.name).alias("target_table")
        count_dfs.append(
            warehouse.key_rules(table.folder).read().select(table_name, "*")
        )
        period_dfs.append(
            warehouse.history(table.folder)
            .read()
            .select(table_name, "start_at", "end_at")
        )
    boundary_by_metric = {"versions_opened": "start_at", "versions_closed": "end_at"}
    daily_version_counts = (
        union_all(period_dfs)
        .unpivot(
            "target_table", list(boundary_by_metric.values()), "edge", "snapshot_date"
        )
        .groupBy(*day_keys)
        .agg(
            *(
                count_if(col("edge") == boundary).alias(metric)
                for metric, boundary in boundary_by_metric.items()
            )
        )
    )
    return (
        union_all(count_dfs)
        .groupBy(*day_keys, "rule_name")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("failed_rows", "dropped_rows", "kept_rows")
            )
        )
        .join(daily_version_counts, day_keys, "left")
        .fillna(0, list(boundary_by_metric))
    )
