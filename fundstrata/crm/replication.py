"""Replication of CRM objects from incremental extracts into SCD Type 2 history tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)

from fundstrata.crm.objects import CrmObject
from fundstrata.functions.names import quote_identifiers, column, quote_identifier
from fundstrata.operators.frames import union_all
from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import latest_per_key
from fundstrata.operators.quality import drop_null_keys
from fundstrata.operators.sequences import with_next
from fundstrata.operators.upserts import as_tombstones
from fundstrata.session import run_concurrently
from fundstrata.sources.cursors import rows_since_cursor
from fundstrata.sources.schemas import fit
from fundstrata.sources.tables import REMOVED, Table
from fundstrata.warehouse import Warehouse


def replicate(
    warehouse: Warehouse, crm_object: CrmObject, extracts: DataFrame
) -> Table:
    """Merge extracts received since the last run into the object's replica and return the replica.

    Each change except a delete opens a version that is valid until the record's next change. Late-arriving
    changes are ordered by change time, and a re-extracted change replaces its stored version.

    End times come from a two-column log of all changes, which also covers deletes and archived
    versions. As a result, wide rows with hundreds of columns are shuffled only once, and a run writes only
    the versions that it opens or shortens.
    """
    replica = warehouse.crm_replica(crm_object.name)
    archive = warehouse.crm_archive(crm_object.name)
    new_rows, progress = rows_since_cursor(extracts, crm_object.cursor, replica)
    if not progress and replica.exists():
        return replica
    key = crm_object.key
    version_keys = [crm_object.key, "start_at"]
    replica_cols = quote_identifiers(dict.fromkeys([key, *crm_object.columns]))
    changes = drop_null_keys(new_rows, [key, crm_object.changed_at]).selectExpr(
        *replica_cols,
        f"{quote_identifier(crm_object.changed_at)} AS start_at",
        f"{quote_identifier(crm_object.deleted) if crm_object.deleted else 'false'} AS {REMOVED}",
        f"struct({', '.join(quote_identifiers([crm_object.cursor, *crm_object.ties]))}) AS __pull",
    )
    change_log = warehouse.table(f"state/{crm_object.name}_change_times")
    # Backfill the change log from existing versions if the replica was populated by another process.
    backfill_dfs = (
        []
        if change_log.exists()
        else [table.read() for table in (replica, archive) if table.exists()]
    )
    change_log.append(
        union_all(
            [
                changes.select(*quote_identifiers(version_keys)),
                *(_change_times(df, key) for df in backfill_dfs),
            ]
        )
    )

    if replica.exists():
        # Validate the schema first, because the union below would silently coerce mismatched types.
        changes, _ = fit(changes, replica.state().schema, declared=())
        changed_keys = changes.select(quote_identifier(key)).distinct()
        end_times = _compute_end_times(
            skew_join(change_log.read(), changed_keys, [key], "left_semi"), key
        )
        if archive.exists():
            _revise_archive(archive, key, changes, end_times)
        candidates = union_all(
            [changes, replica.lookup(changed_keys, [key])], fill_missing=True
        )
    else:
        end_times = _compute_end_times(change_log.read(), key)
        candidates = changes.withColumn("end_at", lit(None))
    deduplicated = latest_per_key(candidates, version_keys, ["__pull"]).join(
        end_times, version_keys
    )
    updates = deduplicated.filter("__pull IS NOT NULL OR NOT end_at <=> __end")
    replica.merge(
        updates.selectExpr(*replica_cols, "start_at", "__end AS end_at", REMOVED),
        version_keys,
        progress=progress,
    )
    return replica


def _change_times(versions: DataFrame, key: str) -> DataFrame:
    return versions.select(
        quote_identifier(key), explode(array("start_at", "end_at")).alias("start_at")
    ).dropna()


def _compute_end_times(change_times: DataFrame, key: str) -> DataFrame:
    return with_next(
        change_times.distinct(), [key], "start_at", col("start_at"), "__end"
    )


def _revise_archive(
    archive: Table, key: str, changes: DataFrame, end_times: DataFrame
) -> None:
    """Shorten archived versions that span a late-arriving change, and delete re-extracted versions."""
    version_keys = [key, "start_at"]
    earliest_changes = changes.groupBy(quote_identifier(key)).agg(
        F.min("start_at").alias("__earliest")
    )
    affected = (
        archive.lookup(earliest_changes, [key])
        .filter(col("__earliest") < col("end_at"))
        .drop("__earliest")
    )
    if not affected.isEmpty():
        retained = affected.join(changes, version_keys, "left_anti").join(
            end_times, version_keys
        )
        updates = retained.withColumn("end_at", col("__end")).drop("__end")
        archive.merge(
            updates.unionByName(
                as_tombstones(affected, version_keys), allowMissingColumns=True
            ),
            version_keys,
        )


def replicate_all(
    warehouse: Warehouse, extracts: Mapping[CrmObject, DataFrame]
) -> list[Table]:
    """Replicate multiple objects concurrently, each with its own extracts and cursor."""
    return run_concurrently(
        warehouse.spark, lambda item: replicate(warehouse, *item), extracts.items()
    )


def replica_sizes(warehouse: Warehouse, crm_objects: Iterable[CrmObject]) -> DataFrame:
    """Return column, record, version and open-version counts and the latest change time per non-empty replica."""
    replicas = {
        crm_object: warehouse.crm_replica(crm_object.name).read()
        for crm_object in crm_objects
    }
    versions = union_all(
        replica.select(
            lit(crm_object.name).alias("object_name"),
            lit(len(replica.columns)).alias("column_count"),
            column(crm_object.key).cast("string").alias("key"),
            "start_at",
            "end_at",
        )
        for crm_object, replica in replicas.items()
    )
    return versions.groupBy("object_name", "column_count").agg(
        count_distinct("key").alias("records"),
        count("*").alias("versions"),
        count_if(col("end_at").isNull()).alias("open_versions"),
        F.max("start_at").alias("last_change"),
    )
