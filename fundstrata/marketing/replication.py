"""Incremental replication of marketing objects into latest-state tables (SCD Type 1)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundstrata.operators.frames import collect_at_most
from fundstrata.operators.latest import latest_per_key
from fundstrata.session import materialize, run_concurrently
from fundstrata.sources.cursors import rows_since_cursor
from fundstrata.warehouse import Warehouse

RECORD_KEY = ["object_name", "record_id"]
REVISION_ORDER = ["updated_at", "synced_at"]
MAX_OBJECTS = 1_000


def latest_records(extracts: DataFrame) -> DataFrame:
    """Return the latest revision of each record."""
    return latest_per_key(extracts, RECORD_KEY, REVISION_ORDER)


def replicate_objects(warehouse: Warehouse, extracts: DataFrame) -> None:
    """Upsert records synced since the last run into one table per object.

    The cursor advances only after all tables are written. An interrupted run is reprocessed on
    retry; the upserts are idempotent, so tables that were already updated are unchanged.
    """
    cursor = warehouse.table("marketing/cursor")
    new_records, cursor_update = rows_since_cursor(extracts, "synced_at", cursor)
    if not cursor_update:
        return
    # Materialize to scan and shuffle only once. The result is sorted, so each upsert skips other objects' rows.
    new_records = materialize(latest_records(new_records))
    object_names = collect_at_most(
        new_records.select("object_name").distinct(), MAX_OBJECTS, "marketing objects"
    )

    def upsert(name: str) -> None:
        warehouse.marketing_object(name).merge(
            new_records.filter(col("object_name") == name),
            ["record_id"],
            REVISION_ORDER,
        )

    run_concurrently(warehouse.spark, upsert, [name for (name,) in object_names])
    cursor.note(cursor_update)
