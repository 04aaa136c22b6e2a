"""Spark session setup, shared scratch storage, and concurrent job submission."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from fundstrata.sources.files import Folder, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The same plans repeat across many tables and batches. These two settings let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("fundstrata").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which is shared by all executors and survives executor loss.

    ``spark.checkpoint.dir`` is required on a cluster. A local session falls back to a temporary
    directory that is removed at process exit. On a cluster, a ``file:`` directory is rejected
    unless an executor can read what the driver writes there, as on a network mount.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fundstrata-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    if not sc.master.startswith("local"):
        _require_shared_storage(spark, checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@cache
def _require_shared_storage(spark: SparkSession, path: str) -> None:
    folder = Folder(spark, path)
    probe_file = f"probe-{uuid.uuid4().hex}"
    if folder.uri.startswith("file:"):
        folder.write_bytes(probe_file, b"shared")
        try:
            spark.read.option("ignoreMissingFiles", False).text(
                escape_glob(f"{folder.uri}/{probe_file}")
            ).collect()
        except Py4JJavaError as error:
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} names {path}, which the executors do not share."
            ) from error


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared directory and reading them back.

    The copy survives executor loss and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_measured(rows: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return materialized_df, observation.get


def run_concurrently(
    spark: SparkSession, job: Callable, items: Iterable, max_workers: int = 8
) -> list:
    """Run ``job(item)`` for each item in a thread pool, so that small tables do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
