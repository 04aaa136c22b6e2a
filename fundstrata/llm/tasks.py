"""Helpers for running vectorized code in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundstrata.llm.buffers import lengths_to_offsets, run_start_mask

CHUNK_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6_000_000

Built = TypeVar("Built")


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the size of the Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents, each task would hold several copies of a 64 MB batch.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``size`` text bytes or list elements. Rows are never split."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, 8)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
            elif pa.types.is_list(column.type):
                row_sizes += column.value_lengths().fill_null(0).to_numpy()
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(row_sizes)[:-1] // size)
        )
        for start, length in zip(
            starts, np.diff(starts, append=batch.num_rows), strict=True
        ):
            yield batch.slice(start, length)
        # Python workers are reused and would otherwise retain their peak memory allocation across tasks.
        pa.default_memory_pool().release_unused()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of ``df``. It must return one array per column of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size):
            yield from pa.table(list(func(chunk)), schema=arrow_schema).to_batches()

    limit_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def map_groups(
    groups: GroupedData, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Like :func:`map_chunks`, but apply ``func`` to each entire group. The caller must bound the group size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(
            list(func(pa.concat_batches(group.to_batches()))), schema=arrow_schema
        )

    return groups.applyInArrow(process_group, schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to chunks of a text column as a scalar Arrow UDF. Other columns stay in the JVM."""

    @arrow_udf(result_type)
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(chunk["text"])
                for chunk in iter_chunks([pa.record_batch({"text": texts})])
            ]
        )

    limit_batch_size(SparkSession.active())
    return run(make_valid_utf8(text))


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker and caches the result for the job.

    The arguments are broadcast, so they must be plain data of bounded size.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create
