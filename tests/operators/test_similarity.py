"""Test the similarity join against a brute-force comparison of all pairs, using synthetic text."""

import random

import pytest

from fundstrata.advisors.sales import find_similar_firms
from fundstrata.operators import similarity
from fundstrata.operators.frames import local_frame
from fundstrata.operators.similarity import find_similar_texts
from fundstrata.session import materialize_measured
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_input_df,
    make_timestamp,
)


def variants(rng: random.Random, text: str) -> set[str]:
    """Return the text, random truncations of it, and a copy with a single-character edit."""
    prefixes = {text[: rng.randint(len(text) // 2, len(text))] for _ in range(3)}
    position = rng.randint(0, len(text))
    return {text, *prefixes, text[:position] + "z" + text[position + 1 :]}


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_similarity_join_matches_brute_force_across_text_lengths(spark, threshold):
    rng = random.Random(7)
    lengths = [*range(16), *range(16), 25, 40, 58, 75, 82, 90, 115, 130, 400]
    originals = ["".join(rng.choices("abcdefgh", k=length)) for length in lengths] + [
        "aaaaaa",
        "ababab",
    ]
    left, right = (
        {variant for text in originals for variant in variants(rng, text)}
        for _ in range(2)
    )
    trigrams = {
        text: {text[n : n + 3] for n in range(len(text) - 2)} for text in left | right
    }
    scores = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a in left
        for b in right
        if trigrams[a]
    )
    input_dfs = (
        local_frame(spark, [(text,) for text in [*texts, *texts, None]], "text string")
        for texts in (left, right)
    )
    assert to_multiset(find_similar_texts(*input_dfs, threshold)) == to_multiset(
        pair for pair in scores if pair[2] >= threshold
    )


def test_exploded_texts_are_not_broadcast_even_for_small_inputs(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, **metrics):
        plans.append(get_executed_plan(df))
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(
        similarity, "materialize_measured", capture_plan_and_materialize
    )
    texts_df = local_frame(
        spark, [("northwindcapital",), ("northwindcapitalllc",)], "text string"
    )
    plans.append(get_executed_plan(find_similar_texts(texts_df, texts_df, 0.7)))
    assert ["BroadcastExchange" in plan for plan in plans] == [False, False]


def test_firms_and_accounts_are_not_broadcast_even_for_small_inputs(spark):
    overall_df = create_input_df(
        spark,
        "advisor_overall",
        [{"firm_name": name} for name in ("North Wind", "NORTHWIND", None)],
    )
    accounts = [
        {"account_id": "a", "account_name": "North-Wind"},
        {"account_id": "b", "account_name": "South Sea"},
    ]
    matches_df = find_similar_firms(
        overall_df,
        create_input_df(
            spark, "crm_accounts", accounts, store="live", start_at=make_timestamp(1)
        ),
    )
    assert "BroadcastExchange" not in get_executed_plan(matches_df)
    assert to_multiset(matches_df) == to_multiset(
        [("North Wind", "a", "North-Wind", 1.0), ("NORTHWIND", "a", "North-Wind", 1.0)]
    )
