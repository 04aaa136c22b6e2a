"""Tests comparing line deduplication with brute-force pairwise edit distance."""

import random
from itertools import combinations, product

import pyarrow as pa
import pytest

from fundstrata.llm.buffers import text_bytes, word_hashes
from fundstrata.llm.edit_variants import (
    class_hashes,
    variant_keys,
    is_within_edit_distance,
)
from fundstrata.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, words_of
from tests.support import to_multiset


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_dedup(rows: list[tuple], max_edits: int, min_words: int) -> list[tuple]:
    seen, result = [], []
    for doc_id, text in sorted(rows):
        unique_lines = []
        exact_dup_count = 0
        near_dup_count = 0
        for line in (text or "").split("\n"):
            words = words_of(line)
            candidates = [
                other for other in seen if min(len(words), len(other)) >= min_words
            ]
            if words and words in seen:
                exact_dup_count += 1
            elif any(edit_distance(words, other) <= max_edits for other in candidates):
                near_dup_count += 1
            else:
                unique_lines.append(line)
            seen.append(words)
        result.append(
            (doc_id, text and "\n".join(unique_lines), exact_dup_count, near_dup_count)
        )
    return result


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_lines_share_variant_key_iff_within_max_edits(max_edits):
    lines = [words for length in range(5) for words in product("abc", repeat=length)]
    hashed_lines = word_hashes(
        text_bytes(pa.array([" ".join(words) for words in lines]))
    )
    line_indices, keys = variant_keys(hashed_lines, max_edits)
    variants = [set(keys[line_indices == n]) for n in range(len(lines))]
    classes = class_hashes(hashed_lines, max_edits)
    for a, b in combinations(range(len(lines)), 2):
        within_max_edits = edit_distance(lines[a], lines[b]) <= max_edits
        assert (
            within_max_edits
            == bool(variants[a] & variants[b])
            == is_within_edit_distance(lines[a], lines[b], max_edits)
        )
        assert not within_max_edits or any(hashes[a] == hashes[b] for hashes in classes)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_deduplication_matches_brute_force(spark, many_partitions, max_edits):
    rng = random.Random(max_edits)

    def generate_line() -> str:
        if rng.random() < 0.3:
            return f"posted by {random_words(rng, 1)[0]} some days ago"
        return rng.choice([" ", "\t "]).join(
            rng.choices(["a", "b", "C", "é"], k=rng.randint(0, 9))
        )

    texts = [
        rng.choice(["\n", "\r\n"]).join(
            generate_line() for _ in range(rng.randint(1, 8))
        )
        for _ in range(60)
    ]
    rows = list(enumerate(EDGE_CASE_TEXTS + texts + EDGE_CASE_TEXTS, start=-5))
    assert to_multiset(
        deduplicate_lines(documents(spark, rows), max_edits, 5)
    ) == to_multiset(brute_force_dedup(rows, max_edits, 5))


def test_handles_long_texts_duplicate_rows_and_null_ids(spark):
    words = random_words(random.Random(1), 30_000)
    long_line = " ".join(words)
    repeated_lines = "\n".join(["again"] * 20_000)
    rows = [
        (None, "own\nshared"),
        (1, "shared"),
        (1, "shared"),
        (2, "shared\n"),
        (3, None),
        (4, " "),
    ]
    rows += [
        (5, long_line),
        (6, " ".join(words[:9] + words[10:])),
        (7, repeated_lines),
        (7, "other\nshared"),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_repeated_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (None, "own"),
        (1, "shared"),
        (1, "shared"),
        (3, None),
        (4, " "),
        (5, long_line),
        (7, "again"),
    ]
    assert to_multiset(deduped_df.select("doc_id", "text", "repeats")) == to_multiset(
        (*row, "extra") for row in [*expected, (7, "other")]
    )


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).isEmpty()
