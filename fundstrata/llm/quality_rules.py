"""Text quality metrics and the filtering rules based on them, implemented as built-in Spark expressions."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from fundstrata.llm.relational import WHITE_SPACE, WORD_CHARACTER, let

REPEAT_WINDOW = 8

# Sentence-ending punctuation in Latin, CJK, Arabic, Urdu, Devanagari, Armenian and Ethiopic scripts.
_SENTENCE_END = "[.!?…。！？؟۔।։።]"


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty strings."""
    return array_remove(split(text, WHITE_SPACE), "")


@dataclass(frozen=True)
class Text:
    """Input to a quality rule. ``text[name]`` returns a metric from ``known`` if present, or computes it inline."""

    content: Column
    words: Column
    known: dict[str, Column] = field(default_factory=dict)

    def __getitem__(self, metric: str) -> Column:
        return (
            self.known[metric]
            if metric in self.known
            else MEASURES[metric](self).cast("long")
        )


def _char_count_measure(character_class: str) -> Callable[[Text], Column]:
    return lambda text: length(
        regexp_replace(text.content, f"[^{character_class}]+", "")
    )


def _count_duplicates(items: Column) -> Column:
    return let(items, lambda values: size(values) - size(array_distinct(values)))


def _non_blank_lines(text: Text) -> Column:
    return F.filter(split(text.content, "\n"), lambda line: line.rlike(WORD_CHARACTER))


def _count_repeated_words(text: Text) -> Column:
    """Count the words covered by duplicate n-grams of ``REPEAT_WINDOW`` words.

    Most documents have none, which distinct n-gram hashes confirm. The n-grams are sorted only if a hash repeats.
    """
    words = text.words
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start + 1, REPEAT_WINDOW))
    )

    def build_ngram(start: Column) -> Column:
        return struct(
            array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, index - 1)["text"],
                get(sorted_ngrams, index + 1)["text"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        increments = transform(
            offsets,
            lambda start, i: least(start - get(offsets, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    exact_count = let(
        let(sort_array(transform(starts, build_ngram)), find_duplicate_starts),
        count_covered_words,
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(exact_count)
    )


MEASURES: dict[str, Callable[[Text], Column]] = {
    "n_words": lambda text: size(text.words),
    "n_distinct_words": lambda text: size(array_distinct(text.words)),
    "word_chars": lambda text: length(concat_ws("", text.words)),
    "n_letters": _char_count_measure(r"\p{L}\p{M}"),
    "n_capitals": _char_count_measure(r"\p{Lu}"),
    "n_symbols": _char_count_measure("#*$%&|<>"),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule that rejects a document when ``fails`` is true. Null is treated as false."""

    name: str
    fails: Callable[[Text], Column]


TOO_SHORT = Rule("too_short", lambda text: text["n_words"] < 20)
REPEATED_PASSAGES = Rule(
    "repeated_passages",
    lambda text: 100 * text["n_repeat_words"] > 30 * text["n_words"],
)

# Rules for prose in any language with space-delimited words.
PROSE_RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule(
        "repeated_lines", lambda text: 100 * text["n_dup_lines"] > 40 * text["n_lines"]
    ),
    Rule("symbols", lambda text: 100 * text["n_symbols"] > 10 * text["n_words"]),
    Rule(
        "word_length",
        lambda text: ~try_divide(text["word_chars"], text["n_words"]).between(3, 12),
    ),
    Rule("few_letters", lambda text: 100 * text["n_letters"] < 50 * text["word_chars"]),
    Rule("shouting", lambda text: 100 * text["n_capitals"] > 40 * text["word_chars"]),
    # Vocabulary size grows roughly with the square root of length, so a fixed ratio would reject long documents.
    Rule(
        "small_vocabulary",
        lambda text: text["n_distinct_words"] < 2 * sqrt(text["n_words"]),
    ),
    Rule(
        "no_sentences",
        lambda text: (text["n_words"] >= 100) & ~text.content.rlike(_SENTENCE_END),
    ),
)
