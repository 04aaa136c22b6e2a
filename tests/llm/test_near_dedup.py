"""Tests comparing near-duplicate groups with brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fundstrata.llm import near_dedup
from fundstrata.llm.minhash import MinHash
from fundstrata.llm.near_dedup import (
    drop_near_duplicates,
    find_near_duplicates,
    signature_mismatches,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    words_of,
)
from tests.support import to_multiset


def shingles(text: str | None) -> set[tuple]:
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [item for item in doc_shingles if item[0] is not None and item[1]], 2
    ):
        if not left.isdisjoint(right) and 100 * len(left & right) >= 75 * len(
            left | right
        ):
            low, high = sorted((group_ids[left_id], group_ids[right_id]))
            group_ids = {
                doc_id: low if group_id == high else group_id
                for doc_id, group_id in group_ids.items()
            }
    return [
        (doc_id, len(shingle_set), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(
            rng.sample(range(len(words)), num_edits),
            random_words(rng, num_edits),
            strict=True,
        )
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def adversarial_corpus() -> list[tuple]:
    rng = random.Random(5)
    base_words = random_words(rng, 150)
    shared_passage = random_words(rng, 80)
    boundary_words = random_words(rng, 104)
    # Cover a cluster near the threshold, texts sharing most words, a transitive chain, and pairs at and just below 75%.
    texts = [apply_random_edits(rng, base_words, rng.randint(0, 6)) for _ in range(120)]
    texts += [shared_passage + random_words(rng, rng.randint(8, 30)) for _ in range(60)]
    texts.append(random_words(rng, 100))
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [boundary_words, boundary_words[:79], boundary_words[26:]]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + [" ".join(random_words(rng, 30_000))] * 2
    )
    rng.shuffle(texts)
    rows = list(enumerate(texts, start=-3))
    return [
        *rows,
        rows[9],
        (None, texts[0]),
        (900, "two texts"),
        (900, "of one id"),
        (901, "OF ONE\tID"),
    ]


@pytest.mark.parametrize("block_shingles", [10**6, 10_000])
def test_groups_match_brute_force(spark, block_shingles):
    rows = adversarial_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), block_shingles=block_shingles
    )
    assert to_multiset(result_df) == to_multiset(brute_force_groups(rows))


def test_shared_passage_does_not_trigger_tile_comparisons(spark, monkeypatch):
    rng = random.Random(6)
    shared_passage = random_words(rng, 100)
    rows = [
        (doc_id, " ".join(shared_passage + random_words(rng, 50)))
        for doc_id in range(1_500)
    ]
    monkeypatch.setattr(near_dedup, "_tile_links", lambda *_: 1 / 0)
    assert find_near_duplicates(documents(spark, rows)).filter("kept").count() == len(
        rows
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            (2, "a b c"),
            (1, "A B C"),
            (1, "A B C"),
            (3, None),
            (4, None),
            (None, "a b c"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.select("doc_id", "kept")) == to_multiset(
        (doc_id, "extra") for doc_id in (1, 3, 4, None)
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_similarity_estimate_corrects_for_random_collisions(spark, bits):
    rng = random.Random(bits)
    minhash = MinHash(shingle_words=1, bits=bits)
    for num_shared, similarity in [(0, 0), (60, 1 / 3), (105, 7 / 9)]:
        word_pools = [random_words(rng, 240 - num_shared) for _ in range(100)]
        texts = pa.array(
            [
                " ".join(words)
                for pool in word_pools
                for words in (pool[:120], pool[-120:])
            ]
        )
        signatures = minhash.signatures(minhash.minima(minhash.shingle_sets(texts)))
        mismatches = minhash.mismatches(signatures[::2], signatures[1::2])
        assert np.mean(minhash.estimate(mismatches)) == pytest.approx(
            similarity, abs=0.02
        )
        assert np.mean(minhash.is_promising(mismatches)) == pytest.approx(
            float(similarity > 0.75), abs=0.01
        )
    assert signatures.shape[1] == -(-240 * bits // 64)
    signature_cols = (lit(row.tolist()).cast("array<long>") for row in signatures[:2])
    assert (
        spark.range(1).select(signature_mismatches(*signature_cols, minhash)).first()[0]
        == mismatches[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
