"""Tests comparing context-tree scores with the textbook recursion, and the unigram baseline with word counts."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from fundstrata.llm.lm_scoring import score_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    words_of,
)


def iter_bit_contexts(text: str | None, depth: int):
    """Yield (bit prefix within the byte, context bytes latest first, bit) for each bit of the text and end marker."""
    data = b"\xff" * depth + ascii_lower(text).encode() + b"\xff"
    for byte_index in range(depth, len(data)):
        bits = f"{data[byte_index]:08b}"
        for bit_index in range(8):
            yield bits[:bit_index], data[byte_index - depth : byte_index][::-1], int(
                bits[bit_index]
            )


class ReferenceCtwModel:
    """Context-tree weighting (CTW) as originally published, updating a single context path per bit."""

    def __init__(self):
        # Per node: zero count, one count, log KT estimate, log product of child probabilities, log weighted probability.
        self.nodes = defaultdict(lambda: (0, 0, 0.0, 0.0, 0.0))

    def see(self, prefix: str, context: bytes, bit: int, learn: bool) -> float:
        """Return the change in the root's log weighted probability for this bit, updating the tree if `learn` is set."""
        log_delta = 0.0
        for depth in range(len(context), -1, -1):
            zeros, ones, log_kt, log_children, prev_log_weighted = self.nodes[
                prefix, context[:depth]
            ]
            log_kt += math.log(((ones if bit else zeros) + 0.5) / (zeros + ones + 1))
            log_children += log_delta
            log_mixture = max(log_kt, log_children) + math.log(
                (1 + math.exp(-abs(log_kt - log_children))) / 2
            )
            log_weighted = log_kt if depth == len(context) else log_mixture
            log_delta = log_weighted - prev_log_weighted
            if learn:
                self.nodes[prefix, context[:depth]] = (
                    zeros + 1 - bit,
                    ones + bit,
                    log_kt,
                    log_children,
                    log_weighted,
                )
        return log_delta


@pytest.mark.parametrize(("depth", "broadcast_entries"), [(2, 0), (4, 60), (6, 10**6)])
def test_scores_match_brute_force_regardless_of_broadcast_size(
    spark, depth, broadcast_entries
):
    rng = random.Random(depth)
    vocabulary = random_words(rng, 12)
    rows = list(
        enumerate(
            EDGE_CASE_TEXTS
            + [" ".join(rng.choices(vocabulary, k=25)) for _ in range(12)]
        )
    )
    rows += [rows[13], (13, "same id, other text"), (None, "no id")]
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    reference_model = ReferenceCtwModel()
    counts = Counter()
    for text in training_texts:
        counts.update([*words_of(ascii_lower(text)), None])
        for bit_context in iter_bit_contexts(text, depth):
            reference_model.see(*bit_context, learn=True)

    def compute_expected_row(doc_id: int | None, text: str | None) -> tuple:
        tokens = [*words_of(ascii_lower(text)), None]
        unigram_log_prob = sum(
            math.log10((counts[t] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for t in tokens
        )
        ctw_log_prob = sum(
            reference_model.see(*bit_context, learn=False)
            for bit_context in iter_bit_contexts(text, depth)
        )
        bits_per_byte = -ctw_log_prob / math.log(2) / (len((text or "").encode()) + 1)
        in_vocab_count = sum(token in counts for token in tokens)
        return (
            doc_id,
            not (doc_id and doc_id % 3),
            len(tokens),
            in_vocab_count,
            counts.total(),
            unigram_log_prob,
            ctw_log_prob / math.log(10),
            bits_per_byte,
        )

    actual_rows = score_texts(
        documents(spark, rows), col("doc_id") % 3 != 0, depth, broadcast_entries
    ).collect()
    expected_rows = [compute_expected_row(*row) for row in rows]
    for actual, expected in zip(
        *(
            sorted(results, key=lambda r: repr(r[:4]))
            for results in (actual_rows, expected_rows)
        ),
        strict=True,
    ):
        assert actual[:5] == expected[:5] and actual[5:] == pytest.approx(
            expected[5:], rel=1e-6
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_texts(
        documents(spark, [(1, "two words " * 100_000)]), lit(False)
    ).collect()
    assert tuple(row)[:6] == (1, True, 200_001, 0, 0, 0.0)
    assert row.bits_per_byte == pytest.approx(8)


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), lit(True)).isEmpty()
