"""Write streaming micro-batches to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fundstrata.sources.tables import Table

BatchWriter = Callable[[DataFrame, dict], None]


def is_batch_committed(table: Table, progress: dict) -> bool:
    """Return whether the micro-batch identified by ``progress`` is already committed to the table."""
    return table.progress().get("batch", -1) >= progress["batch"]


def run_available(
    stream: DataFrame, checkpoint: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each available micro-batch not yet checkpointed, then stop."""
    writer = stream.writeStream.foreachBatch(process_batch).trigger(availableNow=True)
    writer.option("checkpointLocation", checkpoint).start().awaitTermination()


def write_available_batches(
    stream: DataFrame, table: Table, write_batch: BatchWriter, *, cache: bool = False
) -> None:
    """Call ``write_batch(batch_df, progress)`` for each available micro-batch, then stop.

    The writer's final write must go to ``table`` and include ``progress``, so that a batch Spark
    replays after a crash is detected and skipped. The checkpoint is stored inside the table's
    folder because batch IDs are only meaningful for that checkpoint.

    Set ``cache`` if the writer reads a batch more than once.
    """

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        progress = {"batch": batch_id}
        if is_batch_committed(table, progress):
            return
        try:
            write_batch(batch_df.persist() if cache else batch_df, progress)
        finally:
            batch_df.unpersist()

    run_available(
        stream,
        f"{table.path}/_stream/{table.progress().get('reset', 0)}",
        write_if_uncommitted,
    )
