"""Tests for quality measures against a Python reference, and for rule ordering. Low-quality texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    length,
    raise_error,
    repeat,
    sha2,
    when,
)

from fundstrata.llm.quality_cascade import (
    drop_low_quality,
    first_failed_rule,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from fundstrata.llm.quality_rules import PROSE_RULES, Rule, Text, split_words
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words, words_of
from tests.support import to_multiset, get_executed_plan, collect_tuples

PROSE = " ".join(random_words(random.Random(0), 120)) + "."


def reference_measures(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_measures_match_reference_without_python_udfs_or_shuffle(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "#é\r\n", " \n"], k=rng.randint(0, 70)))
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        " ".join(random_words(rng, 40_000) * 2),
    ]
    rows = [*enumerate(texts), (None, PROSE), (None, PROSE)]
    documents(spark, rows).write.parquet(str(tmp_path / "docs"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_quality(
        spark.read.parquet(str(tmp_path / "docs")), report=measures
    )
    assert to_multiset(quality_df.select("doc_id", *measures)) == to_multiset(
        (n, *reference_measures(text)) for n, text in rows
    )
    assert not any(
        node in get_executed_plan(quality_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_each_rule_rejects_only_its_target_text_and_accepts_prose(spark):
    words = PROSE.split()
    invalid_texts = {
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:30]),
        "repeated_lines": PROSE + "\nhome" * 4,
        "symbols": PROSE + " #" * 14,
        "word_length": " ".join(word * 4 for word in words),
        "few_letters": " ".join(f"{word[:2]}{n:04d}" for n, word in enumerate(words))
        + ".",
        "shouting": PROSE.upper(),
        "small_vocabulary": " ".join(random.Random(2).choices(words[:9], k=120)) + ".",
        "no_sentences": PROSE[:-1],
    }
    docs = documents(
        spark, enumerate([PROSE, " ".join(words[:20]), *invalid_texts.values()])
    )
    text = Text(col("text"), split_words(col("text")))
    failed_rules = array_compact(
        array(*(when(rule.fails(text), rule.name) for rule in PROSE_RULES))
    )
    assert [
        row[0] for row in collect_tuples(docs.orderBy("doc_id").select(failed_rules))
    ] == [[], [], *([name] for name in invalid_texts)]
    assert dict(
        collect_tuples(evaluate_quality(docs).select("failed_rule", "kept"))
    ) == {None: True} | dict.fromkeys(invalid_texts, False)
    assert to_multiset(drop_low_quality(docs).select("doc_id", "words")) == to_multiset(
        [(0, "extra"), (1, "extra")]
    )


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("dear", "twin", "cheap", "idle")]
    outcome_counts = {
        (True, True, True, False): 20,
        (True, False, False, False): 30,
        (False, False, False, False): 50,
    }
    order = [
        (step.rule.name, step.rejection)
        for step in order_rules(rules, [100, 11, 10, 1], outcome_counts)
    ]
    assert order == [("cheap", 0.2), ("dear", 0.375), ("idle", 0), ("twin", 0)]


def test_rule_costs_are_measured_on_sample(spark):
    rules = [
        Rule("slow", lambda text: length(sha2(repeat(text.content, 2000), 512)) > 0),
        Rule("quick", lambda text: text["n_words"] > 0),
    ]
    quick_step, slow_step = plan_cascade(
        documents(spark, [(n, PROSE) for n in range(60)]), rules
    )
    assert quick_step.rule.name == "quick" and slow_step.cost > 3 * quick_step.cost


def test_cascade_short_circuits_on_first_failed_rule(spark):
    rules = [
        Rule("first", lambda text: text["n_words"] > 0),
        Rule("never", lambda _: raise_error("ran").isNull()),
    ]
    text = Text(col("text"), split_words(col("text")))
    assert collect_tuples(
        documents(spark, [(1, "a")]).select(first_failed_rule(rules, text))
    ) == [("first",)]


def test_handles_empty_input_and_empty_rule_list(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
    assert collect_tuples(
        evaluate_quality(documents(spark, [(1, None)]), rules=[])
    ) == [(1, None, True)]
