"""Tests for corpus queries against SQL, brute-force results or labels, using the input tables plus edge-case rows."""

import hashlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundstrata.catalog import sql_definition
from fundstrata.llm import queries
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.llm.test_near_dedup import brute_force_groups
from tests.llm.test_secret_scan import strong_spans
from tests.support import assert_same_result, to_multiset, collect_tuples


@pytest.fixture(scope="module")
def corpus(small_data, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_case_rows = {
        "documents": [
            {"doc_id": -1 - n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
        "embeddings": [
            {"vec_id": -100},
            {"vec_id": -200, "embedding": [float("nan")] * 64},
        ],
    }
    for name, rows in edge_case_rows.items():
        source = pq.read_table(f"{small_data}/{name}.parquet")
        pq.write_table(
            pa.concat_tables([source, pa.Table.from_pylist(rows, source.schema)]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def column_by_id(corpus_dir: str, column: str) -> dict:
    return dict(
        collect_tuples(
            pq.read_table(f"{corpus_dir}/documents.parquet", columns=["doc_id", column])
        )
    )


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.lm_scores, "word_frequency_scores"),
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.quality_verdicts, "text_measures"),
    ],
)
def test_query_matches_reference_sql_on_shared_columns(
    spark, corpus, query, definition
):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = connection.sql(sql_definition(query, definition)).to_arrow_table()
    assert expected.num_rows
    assert_same_result(query(spark, corpus).select(*expected.column_names), expected)


def test_near_duplicates_match_brute_force(spark, corpus):
    expected = brute_force_groups(list(column_by_id(corpus, "text").items()))
    assert to_multiset(queries.near_duplicates(spark, corpus)) == to_multiset(expected)


def test_language_id_accuracy_on_held_out_documents(spark, corpus):
    labels = column_by_id(corpus, "lang")
    rows = queries.languages(spark, corpus).filter("held_out AND doc_id >= 0").collect()
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in rows]) > 0.93
    assert np.mean([row.rejected for row in rows]) < 0.05


def test_quality_verdicts_agree_with_labels(spark, small_data):
    labels_df = spark.read.parquet(f"{small_data}/labels.parquet")
    verdicts_df = (
        queries.quality_verdicts(spark, small_data)
        .filter("n_words >= 20")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(
        collect_tuples(
            verdicts_df.selectExpr("quality", "int(kept)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05


def test_token_round_trip_preserves_text(spark, corpus):
    digests = {
        n: hashlib.sha256((text or "").encode()).hexdigest()
        for n, text in column_by_id(corpus, "text").items()
    }
    assert (
        dict(
            collect_tuples(
                queries.token_round_trip(spark, corpus).select(
                    "doc_id", "decoded_sha256"
                )
            )
        )
        == digests
    )


def test_secret_digests_match_reference_regexes(spark, corpus):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        spans = strong_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    findings_df = queries.secret_findings(spark, corpus).drop("spans")
    assert to_multiset(findings_df) == to_multiset(
        build_expected_row(*row) for row in column_by_id(corpus, "text").items()
    )


def test_adding_shard_moves_rows_only_to_new_shard(spark, corpus):
    rows = queries.shard_placement(spark, corpus).collect()
    texts = column_by_id(corpus, "text")
    assert {row.doc_id: row.size for row in rows} == {
        n: len((text or "").encode()) + 1 for n, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
