"""Maintain history and current-state tables from a change data capture (CDC) stream.

No watermark is used: changes are ordered by date regardless of how late they arrive.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fundstrata.functions.names import quote_identifiers, column, quote_identifier
from fundstrata.operators.history import FeedLayout, filter_valid_rows
from fundstrata.operators.quality import key_rule_failures
from fundstrata.operators.upserts import merge_changes, upsert_latest
from fundstrata.sources.tables import Table
from fundstrata.streaming.batches import write_available_batches, is_batch_committed
from fundstrata.warehouse import Warehouse


def _select_change_columns(changes_df: DataFrame, layout: FeedLayout) -> DataFrame:
    metadata_cols = [layout.date, *layout.arrival, *filter(None, [layout.action])]
    return changes_df.select(*layout.record(), *quote_identifiers(metadata_cols))


def stream_history(
    changes_df: DataFrame, layout: FeedLayout, warehouse: Warehouse, name: str
) -> None:
    """Merge the available changes into the named history table.

    Changes are also appended to a change log, partitioned by month, used to replay keys with late-arriving changes.
    The ``dropped`` entry in the history table's progress holds the cumulative count of rows failing each key rule.
    """
    month_expr = f"trunc({quote_identifier(layout.date)}, 'month')"
    history = warehouse.history(name)
    change_log = warehouse.table(f"state/{name}_changes", month_expr)

    def merge_batch(batch_df: DataFrame, progress: dict) -> None:
        if not is_batch_committed(change_log, progress):
            change_log.append(batch_df, progress)
        new_df = change_log.read_appended(change_log.version() - 1)
        stats_df = new_df.agg(
            F.min(expr(month_expr)).cast("string").alias("month"),
            *key_rule_failures(layout.keys),
        )
        dropped_counts = Counter(stats_df.first().asDict())
        min_month = dropped_counts.pop("month")
        dropped_counts.update(history.progress().get("dropped"))
        replay_df = change_log.read(
            month for month in change_log.slices() if min_month and month >= min_month
        )
        merge_changes(
            history, replay_df, new_df, layout, progress | {"dropped": dropped_counts}
        )

    write_available_batches(
        _select_change_columns(changes_df, layout), history, merge_batch
    )


def _state_table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"current/{name}")


def stream_current_state(
    changes_df: DataFrame, layout: FeedLayout, warehouse: Warehouse, name: str
) -> None:
    """Apply the available upserts and deletes to the named current-state table.

    Keys are soft-deleted so that an older, late-arriving change cannot restore them.
    """
    state_table = _state_table(warehouse, name)

    def upsert_batch(batch_df: DataFrame, progress: dict) -> None:
        upsert_latest(
            state_table,
            batch_df,
            layout.keys,
            [layout.date, *layout.arrival, "deleted", *layout.values],
            progress,
        )

    valid_df = _select_change_columns(filter_valid_rows(changes_df, layout), layout)
    write_available_batches(
        valid_df.withColumn("deleted", layout.is_delete()), state_table, upsert_batch
    )


def read_current_state(
    layout: FeedLayout, warehouse: Warehouse, name: str
) -> DataFrame:
    """Return the keys, values and ``changed_on`` date of all non-deleted records."""
    active_df = _state_table(warehouse, name).read().filter(~col("deleted"))
    return active_df.select(*layout.record(), column(layout.date).alias("changed_on"))
