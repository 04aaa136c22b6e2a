"""Backfill an incremental job by replaying a stored table in arrival order."""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from fundstrata.session import scratch_path

DEFAULT_RUNS = 3


def _cutoffs(df: DataFrame, arrival_ts: Column, runs: int) -> list[Column]:
    """Return the arrival timestamps that split ``df`` into roughly equal batches."""
    quantiles = array(*(lit(run / runs) for run in range(1, runs + 1)))
    micros = (
        df.agg(percentile_approx(unix_micros(arrival_ts), quantiles, 100)).first()[0]
        or []
    )
    return [timestamp_micros(lit(cutoff)) for cutoff in sorted(set(micros))[:-1]]


def growing_table(
    df: DataFrame, arrival_ts: Column, runs: int = DEFAULT_RUNS
) -> Iterator[DataFrame]:
    """Yield up to ``runs`` cumulative point-in-time snapshots, ending with the full table."""
    for cutoff in _cutoffs(df, arrival_ts, runs):
        yield df.filter(arrival_ts <= cutoff)
    yield df


def arrival_batches(
    df: DataFrame, arrival_ts: Column, runs: int = DEFAULT_RUNS
) -> Iterator[DataFrame]:
    """Split ``df`` into up to ``runs`` batches, oldest first. Rows with a null timestamp go in the first batch."""
    for start, end in pairwise([None, *_cutoffs(df, arrival_ts, runs), None]):
        batch_df = df if start is None else df.filter(arrival_ts > start)
        yield (
            batch_df
            if end is None
            else batch_df.filter(arrival_ts.isNull() | (arrival_ts <= end))
        )


def replay(
    df: DataFrame,
    arrival_ts: Column,
    job: Callable[[DataFrame], None],
    runs: int = DEFAULT_RUNS,
) -> None:
    """Replay ``df`` through a streaming ``job`` in batches, restarting the job for each batch."""
    spark = df.sparkSession
    source_path = scratch_path(spark, "inbox")
    for batch_df in arrival_batches(df, arrival_ts, runs):
        batch_df.write.mode("append").parquet(source_path)
        job(spark.readStream.schema(df.schema).parquet(source_path))
