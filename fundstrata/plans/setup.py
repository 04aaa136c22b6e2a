"""Idempotent warehouse setup. Safe to run on every deployment: existing tables are never truncated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fundstrata.advisors.marts import MART_SCHEMAS, open_mart
from fundstrata.feed.registry import declare_endpoints
from fundstrata.functions.numbers import zero_if_null
from fundstrata.operators.frames import local_frame, union_all
from fundstrata.sources.inputs import SCHEMAS
from fundstrata.sources.tables import Table
from fundstrata.warehouse import Warehouse


def set_up_warehouse(
    warehouse: Warehouse, endpoints_df: DataFrame, replicas: Sequence[str] = ()
) -> dict[str, Table]:
    """Create any missing tables, merge ``endpoints_df`` into the registry and return the tables.

    Each of the named CRM ``replicas`` gets an archive ``<name>_history`` with the same schema, and a view
    ``<name>_all`` over both. Views are stored with the warehouse, which is then attached to the session.
    """
    declare_endpoints(warehouse.registry, endpoints_df)
    tables = {
        "registry": warehouse.registry,
        "audit_log": warehouse.audit_log.create(SCHEMAS["feed_audit_log"]),
    }
    tables |= {name: open_mart(warehouse, name) for name in MART_SCHEMAS}
    for replica in replicas:
        live_table = warehouse.crm_replica(replica)
        tables[f"{replica}_history"] = warehouse.crm_archive(replica).create_like(
            live_table.read(), live_table.state().keys
        )
        warehouse.define_history_view(f"{replica}_all", replica)
    warehouse.attach()
    return tables


def build_inventory(warehouse: Warehouse, tables: dict[str, Table]) -> DataFrame:
    """List the given tables and all stored views with their column and row counts."""
    objects = [(name, "table", table.read()) for name, table in tables.items()]
    objects += [(name, "view", warehouse.view(name)) for name in warehouse.views()]
    column_counts = [(name, kind, len(df.columns)) for name, kind, df in objects]
    combined_df = union_all(
        df.select(lit(name).alias("object_name")) for name, _, df in objects
    )
    return (
        local_frame(
            warehouse.spark,
            column_counts,
            "object_name string, object_kind string, column_count int",
        )
        .join(combined_df.groupBy("object_name").count(), "object_name", "left")
        .withColumn("row_count", zero_if_null("count"))
        .drop("count")
    )
