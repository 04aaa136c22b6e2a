"""Tables stored as plain Parquet folders, one folder per commit.

Each write is staged in a hidden folder and atomically renamed to ``__batch=<n>``. A state file in that folder lists
the active folders and stores the job's progress, so data and progress are always committed together.

Merges are merge-on-read: they only write delta rows, which readers resolve by key until the table is compacted.

This module never deletes files. A table supports a single writer and any number of concurrent readers.
"""

import datetime as dt
import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from fundstrata.functions.names import quote_identifiers, column
from fundstrata.operators.frames import local_frame
from fundstrata.operators.joins import skew_join
from fundstrata.operators.latest import latest_per_key
from fundstrata.sources.files import Folder, escape_glob
from fundstrata.sources.schemas import SUMMARY_FILE, fit, build_summary_file

SliceValue = dt.date | bool | str | None

# The partition columns, and the tombstone flag that marks a key as deleted in a merge.
BATCH = "__batch"
SLICE = "__slice"
REMOVED = "__removed"
STATE_FILE = "_state/state.json"


@dataclass(frozen=True)
class TableState:
    """Table metadata as of a commit.

    Attributes:
        declared: The columns whose types are fixed.
        settled: The base folders. Their rows are read as is unless a delta row has the same key.
        merged: The delta folders. Their rows are deduplicated by key, keeping the highest ``by`` values
            and breaking ties by latest batch.
        rewritten: The latest batch that was not a plain append.
    """

    batch: int = 0
    schema: StructType = field(default_factory=StructType)
    declared: Sequence[str] = ()
    slice_by: str | None = None
    settled: Sequence[str] = ()
    merged: Sequence[str] = ()
    keys: Sequence[str] = ()
    by: Sequence[str] = ()
    rewritten: int = 0
    progress: Mapping = field(default_factory=dict)

    def stored_schema(self) -> StructType:
        """Return the physical schema, including internal columns."""
        schema = (
            StructType([*self.schema.toNullable()])
            .add(BATCH, "integer")
            .add(REMOVED, "boolean")
        )
        return schema.add(SLICE, "string") if self.slice_by else schema


class Table:
    """A table stored at ``path``. The file system must support atomic folder renames.

    ``slice_by`` is a date or boolean SQL expression that partitions the table and is fixed by the first write.
    Each partition (slice) has its own folders, so it can be read or replaced independently.

    Writes are aligned to the table schema by column name; see :func:`fundstrata.sources.schemas.fit`.
    """

    def __init__(self, spark: SparkSession, path: str, slice_by: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._slice_by = slice_by
        self._folder = Folder(spark, self.path)

    def version(self) -> int:
        """Return the number of commits so far."""
        return _parse_batch(self._folder.last_name(f"{BATCH}=*") or _batch_folder(0))

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def state(self) -> TableState:
        """Return the table metadata from the latest commit."""
        if not (batch := self.version()):
            return TableState(slice_by=self._slice_by)
        metadata = json.loads(
            self._folder.read_bytes(f"{_batch_folder(batch)}/{STATE_FILE}")
        )
        return TableState(
            **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )

    def progress(self) -> Mapping:
        """Return the progress metadata committed with the data, such as a cursor or batch ID."""
        return self.state().progress

    def slices(self) -> set[str]:
        """Return the table's partition values as strings."""
        return {_parse_slice(folder) for folder in self.state().settled}

    def read(self, slices: Iterable[SliceValue] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        state = self._existing_state()
        folders = (
            state.settled if slices is None else _folders_for_slices(state, slices)
        )
        base_df = self._scan(state, folders)
        if not state.merged:
            return _drop_internal_columns(base_df)
        candidates_df = self._scan(state, state.merged)
        delta_keys_df = candidates_df.select(*quote_identifiers(state.keys))
        if state.by:
            candidates_df = candidates_df.unionByName(
                _matching(base_df, delta_keys_df, "left_semi")
            )
        return _drop_internal_columns(
            _matching(base_df, delta_keys_df, "left_anti").unionByName(
                _resolve_latest_rows(state, candidates_df)
            )
        )

    def lookup(
        self, keys_df: DataFrame, on: Sequence[str], where: Column | None = None
    ) -> DataFrame:
        """Join the table with ``keys_df``, which must be unique on the join keys ``on``.

        This is cheaper than joining :meth:`read`, since only the matching rows are deduplicated. ``where`` filters
        the result on the table's columns and keeps the value columns of excluded rows out of the shuffle.
        """
        state = self._existing_state()
        keys_df = keys_df.withColumns(
            {name: column(name).try_cast(state.schema[name].dataType) for name in on}
        )
        stored_df = self._scan(state, [*state.settled, *state.merged])
        df = stored_df if where is None else stored_df.filter(where)
        if where is not None and state.merged:
            # Keep filtered-out rows as tombstones so that they still supersede older versions of their keys.
            excluded_df = (
                stored_df if state.by else self._scan(state, state.merged)
            ).filter(~where.eqNullSafe(True))
            tombstones_df = excluded_df.select(
                *quote_identifiers(dict.fromkeys([*state.keys, *state.by])), BATCH
            )
            df = df.unionByName(
                tombstones_df.withColumn(REMOVED, lit(True)), allowMissingColumns=True
            )
        matched_df = skew_join(df, keys_df, on)
        return _drop_internal_columns(
            _resolve_latest_rows(state, matched_df) if state.merged else matched_df
        )

    def read_appended(self, after_batch: int) -> DataFrame:
        """Read the rows appended after the given batch."""
        state = self._existing_state()
        if 0 < after_batch < state.rewritten:
            raise ValueError(
                f"{self.path} was rewritten after batch {after_batch}, so its new rows are unknown."
            )
        return _drop_internal_columns(
            self._scan(
                state,
                [name for name in state.settled if _parse_batch(name) > after_batch],
            )
        )

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a stream, with its current schema plus the ``BATCH`` column."""
        state = self._existing_state()
        reader = self.spark.readStream.schema(state.stored_schema()).option(
            "maxFileAge", "36500d"
        )
        df = reader.parquet(escape_glob(self.path), pathGlobFilter="*.parquet")
        return df.filter(F.col(BATCH) >= state.rewritten).drop(SLICE, REMOVED)

    def unused_folders(self) -> list[str]:
        """List unreferenced batch and staging folders for a retention job to expire."""
        state = self.state()
        active_batches = {
            state.batch,
            *map(_parse_batch, [*state.settled, *state.merged]),
        }
        stale_folders = [
            name
            for name in self._folder.names(f"{BATCH}=*")
            if _parse_batch(name) not in active_batches
        ]
        return [
            f"{self.path}/{name}"
            for name in [*stale_folders, *self._folder.names("_staged-*")]
        ]

    def create(self, schema: StructType | str) -> "Table":
        """Declare the columns, their types and the ``NOT NULL`` ones, unless the table already exists."""
        if not (state := self.state()).batch:
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._commit(replace(state, schema=schema, declared=schema.names))
        return self

    def create_like(self, df: DataFrame, keys: Sequence[str] = ()) -> "Table":
        """Create an empty table with the schema of ``df`` if it does not exist. Column types can widen later."""
        if not (state := self.state()).batch:
            self._commit(replace(state, schema=df.schema.toNullable(), keys=keys))
        return self

    def note(self, progress: Mapping) -> None:
        """Commit progress metadata without changing any data."""
        self._commit(self.state(), progress=progress)

    def append(self, df: DataFrame, progress: Mapping | None = None) -> None:
        """Append rows, or upsert them if the table has keys."""
        state = self.state()
        self._commit(state, df, progress, merging=bool(state.keys))

    def overwrite(
        self, df: DataFrame, progress: Mapping | None = None, keys: Sequence[str] = ()
    ) -> None:
        """Replace all rows and undeclared columns. Pass the unique ``keys`` that any later merges will use."""
        state = _truncate_state(self.state())
        declared_schema = StructType(
            [col for col in state.schema if col.name in state.declared]
        )
        self._commit(
            replace(state, schema=declared_schema, keys=keys, by=()), df, progress
        )

    def replace_slices(
        self,
        slices: Iterable[SliceValue],
        df: DataFrame,
        progress: Mapping | None = None,
    ) -> None:
        """Atomically drop the given partitions and append ``df``."""
        state = self.state()
        retained_folders = sorted(
            set(state.settled).difference(_folders_for_slices(state, slices))
        )
        self._commit(
            replace(state, settled=retained_folders, rewritten=state.batch + 1),
            df,
            progress,
        )

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        progress: Mapping | None = None,
    ) -> None:
        """Upsert rows by key, keeping the existing row if its ``order_by`` values are greater.

        Each key may have at most one regular row and any number of ``REMOVED`` tombstones. A key with only
        tombstones is deleted. Key matching is null-safe. Existing rows are neither read nor rewritten.
        """
        state = self.state()
        if state.merged and (state.keys, state.by) != (list(keys), list(order_by)):
            raise ValueError(
                f"{self.path} has rows merged on {state.keys} by {state.by}; compact it first."
            )
        merging = bool(state.settled or state.merged)
        if REMOVED in df.columns and not merging:
            df = df.filter(f"{REMOVED} IS NOT TRUE")
        self._commit(
            replace(state, keys=keys, by=order_by, rewritten=state.batch + 1),
            df,
            progress,
            merging,
        )

    def compact(self) -> None:
        """Rewrite the table with its deltas applied, so that readers no longer need to resolve them."""
        if (state := self.state()).merged:
            self._commit(_truncate_state(state), self.read())

    def reset(self, schema: str) -> None:
        """Truncate the table, replace its schema and clear its progress. Streaming writes get a new checkpoint."""
        state = _truncate_state(self.state())
        empty_state = TableState(
            state.batch, StructType.fromDDL(schema), slice_by=state.slice_by
        )
        self._commit(
            replace(empty_state, rewritten=state.rewritten),
            progress={"reset": state.rewritten},
        )

    def _existing_state(self) -> TableState:
        if not (state := self.state()).batch:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return state

    def _scan(self, state: TableState, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return local_frame(self.spark, [], state.stored_schema())
        paths = (escape_glob(f"{self.path}/{name}") for name in folders)
        return (
            self.spark.read.schema(state.stored_schema())
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def _commit(
        self,
        state: TableState,
        df: DataFrame | None = None,
        progress: Mapping | None = None,
        merging: bool = False,
    ) -> None:
        staging_folder = f"_staged-{uuid.uuid4().hex}"
        batch_folder = _batch_folder(state.batch + 1)
        state = replace(
            state,
            batch=state.batch + 1,
            progress={**state.progress, **(progress or {})},
        )
        if df is not None:
            df, schema = fit(df, state.schema, state.declared, ignored=[REMOVED])
            added = [
                batch_folder + suffix
                for suffix in _write(
                    df, f"{self.path}/{staging_folder}", state.slice_by
                )
            ]
            folders = (
                {"merged": [*state.merged, *added]}
                if merging
                else {"settled": [*state.settled, *added]}
            )
            state = replace(state, schema=schema, **folders)
        state_json = json.dumps(vars(state) | {"schema": state.schema.jsonValue()})
        self._folder.write_bytes(f"{staging_folder}/{STATE_FILE}", state_json.encode())
        self._folder.write_bytes(
            SUMMARY_FILE, build_summary_file(state.stored_schema())
        )
        self._folder.publish(staging_folder, batch_folder)


def _batch_folder(batch: int) -> str:
    return f"{BATCH}={batch:09d}"


def _parse_batch(folder: str) -> int:
    return int(folder.split("/")[0].removeprefix(f"{BATCH}="))


def _parse_slice(folder: str) -> str:
    return folder.partition(f"/{SLICE}=")[2]


def _folders_for_slices(state: TableState, slices: Iterable[SliceValue]) -> list[str]:
    if state.merged or (state.settled and not state.slice_by):
        raise ValueError(
            "Only a sliced table without merged rows can be read or replaced by slice."
        )
    partition_values = {str(value).lower() for value in slices}
    return [
        folder for folder in state.settled if _parse_slice(folder) in partition_values
    ]


def _truncate_state(state: TableState) -> TableState:
    return replace(state, settled=(), merged=(), rewritten=state.batch + 1)


def _write(df: DataFrame, path: str, slice_by: str | None) -> list[str]:
    """Write ``df`` to a new folder and return each partition's path suffix, or ``[""]`` if unpartitioned."""
    if not slice_by:
        df.write.parquet(path)
        return [""]
    partition_value = coalesce(expr(slice_by).cast("string"), lit("none"))
    df.withColumn(SLICE, partition_value).write.partitionBy(SLICE).parquet(path)
    return [f"/{name}" for name in Folder(df.sparkSession, path).names(f"{SLICE}=*")]


def _matching(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    return skew_join(df, keys_df, keys_df.columns, how, nulls_match=True)


def _resolve_latest_rows(state: TableState, df: DataFrame) -> DataFrame:
    not_removed = ~F.col(REMOVED).eqNullSafe(True)
    return latest_per_key(
        df, state.keys, [*map(column, state.by), F.col(BATCH), not_removed]
    ).filter(not_removed)


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(BATCH, SLICE, REMOVED)
