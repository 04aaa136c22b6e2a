"""Data quality checks and schema enforcement for the deal change feed."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    inline_outer,
    lag,
    length,
    lit,
    struct,
    trunc,
    upper,
)
from pyspark.sql.types import StructType

from fundstrata.deals.positions import POSITIONS
from fundstrata.functions.dates import utc_day
from fundstrata.functions.numbers import distinct_sketch
from fundstrata.operators.history import DELETED, INSERTED, UPDATED, repartition_by_key
from fundstrata.operators.latest import latest_per_key
from fundstrata.operators.quality import conform_to_schema
from fundstrata.sources.tables import Table

TYPED_CHANGES_SCHEMA = """
    deal_id bigint NOT NULL, investor_id bigint NOT NULL, fund_id bigint, deal_date date,
    deal_size_mn decimal(19,2), stake_pct decimal(19,2), change_action string, snapshot_date date NOT NULL"""


def insert_typed(changes: DataFrame, typed_table: Table, reject_table: Table) -> None:
    """Cast raw rows and append them to ``typed_table``, routing rows missing a required value to ``reject_table``."""
    schema = StructType.fromDDL(TYPED_CHANGES_SCHEMA)
    accepted, rejected = conform_to_schema(changes, schema)
    reject_table.append(rejected)
    typed_table.create(schema).append(accepted)


def detect_anomalies(changes: DataFrame) -> DataFrame:
    """Count invalid state transitions, unknown actions and late-arriving changes per snapshot date."""
    # The counts depend on the action, so use it as a tiebreaker for rows with identical values.
    layout = replace(POSITIONS, values=(*POSITIONS.values, "change_action"))
    deduplicated = latest_per_key(
        repartition_by_key(changes, layout),
        [*layout.keys, "snapshot_date"],
        layout.precedence(),
    )
    action = upper("change_action")
    was_open = col("was_open")
    return (
        deduplicated.withColumn(
            "was_open",
            lag(~POSITIONS.is_delete(), default=False).over(POSITIONS.timeline()),
        )
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("changes"),
            count_if((action == INSERTED) & was_open).alias("insert_while_open"),
            count_if((action == UPDATED) & ~was_open).alias("update_while_absent"),
            count_if((action == DELETED) & ~was_open).alias("delete_while_absent"),
            count_if(action.isNull() | ~action.isin(INSERTED, UPDATED, DELETED)).alias(
                "unknown_action"
            ),
            count_if(utc_day("load_dts") > col("snapshot_date")).alias("late_changes"),
        )
    )


def monthly_profile(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row count, null count, max length and approximate distinct count per month and string column.

    Only fixed-size sketches are shuffled, one per task, month and column.
    """
    profiles = (
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            F.max(length(name)).alias("max_length"),
            hll_sketch_estimate(distinct_sketch(name)).alias("distinct_values"),
        )
        for name in columns
    )
    by_month = changes.groupBy(trunc("snapshot_date", "month").alias("snapshot_month"))
    return by_month.agg(array(*profiles).alias("profiles")).select(
        "snapshot_month", inline_outer("profiles")
    )
