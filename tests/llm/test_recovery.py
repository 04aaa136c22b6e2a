"""Tests that results are recomputed after executors lose all shuffle output and cached blocks."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from fundstrata.llm import queries
from fundstrata.llm.lm_scoring import score_texts
from tests.support import to_multiset


def scores_with_rare_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score texts using a join for most of the model. By default, a model this small would be fully broadcast."""
    docs = queries.read_documents(spark, data_dir)
    return score_texts(docs, docs.doc_id % 10 > 0, broadcast_entries=1_000)


SHUFFLE_QUERIES = [
    scores_with_rare_keys,
    queries.near_duplicates,
    queries.deduplicated_lines,
    queries.nearest_vectors,
    queries.shard_placement,
    queries.packed_sequences,
]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Unregister the shuffle output and remove the cached RDD blocks of a local session's only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def stages_run_by_last_job(spark: SparkSession) -> int:
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stage_ids = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    return sum(
        tracker.getStageInfo(stage_id).numCompletedTasks > 0 for stage_id in stage_ids
    )


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_recomputes_same_result_after_executor_loss(spark, settings, tiny_data, query):
    # Disable automatic broadcast joins so that joins shuffle, as they do on a large corpus.
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = query(spark, tiny_data)
    before = result_df.collect()
    simulate_executor_loss(spark)
    after = result_df.collect()
    assert before and to_multiset(map(tuple, after)) == to_multiset(map(tuple, before))
    assert stages_run_by_last_job(spark) > 1
