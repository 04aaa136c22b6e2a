"""Apply quality rules as a short-circuit cascade, ordered by their cost and selectivity on a sample.

Evaluation stops at the first rule that rejects a document, so cheap, selective rules run first. Rule order
affects the cost and which failed rule is reported, but never whether a document passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, java_method, lit, struct, when

from fundstrata.llm.quality_rules import PROSE_RULES, Rule, Text, split_words
from fundstrata.llm.relational import select_id_and_text, let, text_or_empty

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class RuleProfile:
    """A rule, its mean cost in nanoseconds per document, and its rejection rate among documents that reach it."""

    rule: Rule
    cost: float
    rejection: float


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    precomputed: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile each rule on about ``sample_rows`` documents and order the rules by rejections per unit cost.

    Metrics in ``precomputed`` are calculated anyway, so they add no cost. Empty input preserves the given order.
    """
    if not rules:
        return []
    sample_df = docs.sample(min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    metrics_df, text = _with_measures(sample_df, precomputed)
    profile_df = metrics_df.select(
        *(_profile_rule(rule, text).alias(f"rule{i}") for i, rule in enumerate(rules))
    )
    # One row per combination of rule outcomes, so the collect is bounded by the sample size.
    outcomes = (
        profile_df.groupBy(
            array(*(col(f"{name}.fails") for name in profile_df.columns)).alias("fails")
        )
        .agg(
            F.count("*").alias("texts"),
            array(*(F.sum(f"{name}.time") for name in profile_df.columns)).alias(
                "times"
            ),
        )
        .collect()
    )
    doc_count = max(sum(row.texts for row in outcomes), 1)
    costs = [
        max(sum(row.times[i] for row in outcomes) / doc_count, 1.0)
        for i in range(len(rules))
    ]
    return order_rules(rules, costs, {tuple(row.fails): row.texts for row in outcomes})


def order_rules(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcome_counts: dict[tuple[bool, ...], int],
) -> list[RuleProfile]:
    """Greedily order rules by remaining documents rejected per unit cost, breaking ties by lowest cost.

    ``outcome_counts`` maps each combination of rule outcomes to its document count. A rule that only rejects
    documents already rejected by an earlier rule moves to the end.
    """
    remaining, profiles = list(range(len(rules))), []
    while remaining:
        rejected = {
            i: sum(count for fails, count in outcome_counts.items() if fails[i])
            for i in remaining
        }
        best = max(remaining, key=lambda i: (rejected[i] / costs[i], -costs[i]))
        profiles.append(
            RuleProfile(
                rules[best],
                costs[best],
                rejected[best] / max(sum(outcome_counts.values()), 1),
            )
        )
        outcome_counts = {
            fails: count for fails, count in outcome_counts.items() if not fails[best]
        }
        remaining.remove(best)
    return profiles


def evaluate_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Return doc_id, the metrics in ``report``, ``failed_rule`` (null if none) and ``kept`` for each input row.

    Each document is evaluated in full and independently, without a shuffle, so duplicate rows and null ids need
    no special handling. Null text is treated as empty. Other columns are ignored; empty input yields no rows.
    """
    ordered_rules = [profile.rule for profile in plan_cascade(docs, rules, report)]
    metrics_df, text = _with_measures(docs, report)
    evaluated_df = metrics_df.select(
        "doc_id", *report, first_failed_rule(ordered_rules, text).alias("failed_rule")
    )
    return evaluated_df.withColumn("kept", col("failed_rule").isNull())


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns."""
    ordered_rules = [profile.rule for profile in plan_cascade(docs, rules)]
    failure = let(
        split_words(text_or_empty()),
        lambda words: first_failed_rule(ordered_rules, Text(text_or_empty(), words)),
    )
    return docs.filter(failure.isNull())


def first_failed_rule(rules: Sequence[Rule], text: Text) -> Column:
    """Return the name of the first rule that rejects the text. Later rules are not evaluated."""
    cascade = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        cascade = cascade.when(rule.fails(text), rule.name)
    return cascade


def _with_measures(docs: DataFrame, metrics: Sequence[str]) -> tuple[DataFrame, Text]:
    """Precompute ``words`` and the given metric columns. Return the DataFrame and a ``Text`` that references them."""
    df = select_id_and_text(docs).withColumn("words", split_words(col("text")))
    base_text = Text(col("text"), col("words"))
    df = df.withColumns({name: base_text[name] for name in metrics})
    return df, Text(
        base_text.content, base_text.words, {name: col(name) for name in metrics}
    )


def _profile_rule(rule: Rule, text: Text) -> Column:
    """Return a struct of the rule's outcome and its elapsed nanoseconds, measured on the executor."""

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    fails = coalesce(rule.fails(text), lit(False))
    return let(
        nano_time(),
        lambda start_ns: struct(
            fails.alias("fails"), (nano_time() - start_ns).alias("time")
        ),
    )
