"""An exact Jaccard similarity join on the character trigrams of short texts, such as names.

Two sets that overlap enough must share some of their rarest elements (prefix filtering). Joining on
single rare trigrams would still be quadratic, since the trigram vocabulary is limited. The blocking keys are
therefore *combinations* of each text's rarest trigrams, following Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012. Common suffixes such as "capital llc" are not among the rarest, and texts are deduplicated
before comparison.

Spark estimates exploded rows to be no larger than their source texts and would broadcast them, so every
join on such rows has an explicit strategy hint.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fundstrata.operators.joins import skew_join
from fundstrata.session import materialize_measured

# Maps trigrams per blocking key to the maximum missing trigrams it supports. Both cap a text at about 1,200 keys.
_KEY_WIDTHS = {3: 14, 2: 40}
_TEXTS_PER_TASK = 20_000
_ROUNDING_TOLERANCE = 1e-9


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    """Return (left_text, right_text, similarity) for all distinct ``text`` pairs that meet ``threshold``.

    Similarity is the Jaccard index of the two trigram sets: intersection size divided by union size.
    """
    combined_df = left.select("text", lit(True).alias("side")).union(
        right.select("text", lit(False))
    )
    texts = combined_df.groupBy("text").agg(
        F.max("side").alias("is_left"), (~F.min("side")).alias("is_right")
    )
    derived_cols = {
        "id": monotonically_increasing_id(),
        "size": F.size("grams"),
        "sketch": _sketch("grams"),
    }
    texts, counts = materialize_measured(
        _with_trigrams_by_frequency(texts).withColumns(derived_cols), texts=count("*")
    )
    # Size partitions by row count: each text explodes into 100 or more rows, so bytes understate the work.
    num_partitions = max(
        counts["texts"] // _TEXTS_PER_TASK,
        left.sparkSession.sparkContext.defaultParallelism,
    )

    pairs_df = _candidate_pairs(texts.repartition(num_partitions, "id"), threshold)
    for side in ("left", "right"):
        lookup_df = texts.select(_prefix_columns(side, "id", "text", "size"))
        pairs_df = skew_join(pairs_df, lookup_df.hint("merge"), [f"{side}_id"])
    intersection_size = F.size(
        array_intersect(_trigrams("left_text"), _trigrams("right_text"))
    )
    similarity = intersection_size / (
        col("left_size") + col("right_size") - intersection_size
    )
    # Explode a one-element array so the filter is not pushed into the join, which would compute the score twice.
    scored_df = pairs_df.select(
        "left_text", "right_text", explode(array(similarity)).alias("similarity")
    )
    return scored_df.filter(col("similarity") >= threshold)


def _candidate_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """Return (left_id, right_id) for all similar pairs, plus a few false positives.

    Other pairs are pruned in the join condition, so they are never shuffled.
    """
    # A left text uses one key width. A right text is indexed under every width that a similar text can have.
    size = col("size")
    similar_sizes = sequence(
        size - _max_missing_trigrams(size, threshold),
        (size / threshold + _ROUNDING_TOLERANCE).cast("int"),
    )
    index_widths = explode(
        array_distinct(
            transform(
                similar_sizes, lambda other_size: _key_width(other_size, threshold)
            )
        )
    )
    probe_df = _with_blocking_keys(
        texts.filter("is_left").withColumn("width", _key_width(size, threshold)),
        threshold,
        "left",
    )
    index_df = _with_blocking_keys(
        texts.filter("is_right").withColumn("width", index_widths), threshold, "right"
    )

    size_filter = (
        least("left_size", "right_size") / greatest("left_size", "right_size")
        >= threshold
    )
    hamming_distance = bit_count(col("left_sketch").bitwiseXOR(col("right_sketch")))
    sketch_filter = hamming_distance <= _max_missing_trigrams(
        col("left_size") + col("right_size"), 2 * threshold / (1 + threshold)
    )
    candidates_df = skew_join(
        probe_df, index_df.hint("merge"), ["key"], condition=sketch_filter & size_filter
    )
    return candidates_df.select("left_id", "right_id").distinct()


def _prefix_columns(side: str, *names: str) -> list[Column]:
    return [col(name).alias(f"{side}_{name}") for name in names]


def _trigrams(text: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(.{3}))")))


def _sketch(grams_col: str) -> Column:
    """Build a 64-bit sketch in which each trigram flips one bit.

    The Hamming distance between two sketches is a lower bound on the number of differing trigrams.
    """

    def flip_bit(acc: Column, gram: Column) -> Column:
        return acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("long"), pmod(F.hash(gram), lit(64)))
        )

    return aggregate(grams_col, lit(0).cast("long"), flip_bit)


def _max_missing_trigrams(size: Column, threshold: float) -> Column:
    """Return the maximum number of a text's trigrams that can be missing from a similar text."""
    return (size * (1 - threshold) + _ROUNDING_TOLERANCE).cast("int")


def _key_width(size: Column, threshold: float) -> Column:
    max_missing = _max_missing_trigrams(size, threshold)
    max_width = coalesce(
        *(when(max_missing <= limit, width) for width, limit in _KEY_WIDTHS.items()),
        lit(1),
    )
    return least(max_width, size - max_missing)


def _with_trigrams_by_frequency(texts: DataFrame) -> DataFrame:
    """Add each text's trigrams as ``grams``, sorted by ascending document frequency."""
    trigrams_df = texts.withColumn("gram", explode(_trigrams("text")))
    frequencies_df = skew_join(
        trigrams_df, trigrams_df.groupBy("gram").count().hint("shuffle_hash"), ["gram"]
    )
    sorted_grams = sort_array(collect_list(struct("count", "gram")))["gram"]
    return frequencies_df.groupBy(*texts.columns).agg(sorted_grams.alias("grams"))


def _with_blocking_keys(texts: DataFrame, threshold: float, side: str) -> DataFrame:
    """Emit a blocking ``key`` row per combination of ``width`` of a text's ``max_missing + width`` rarest trigrams.

    Keys are generated twice, for pairs whose smaller text is on the left and on the right. The smaller text
    allows fewer missing trigrams, which keeps the long common suffix of a short name out of its keys.
    """
    size = col("size")
    smaller_threshold = 2 * threshold / (1 + threshold)
    max_missing = when(
        col("smaller") == side, _max_missing_trigrams(size, smaller_threshold)
    ).otherwise(_max_missing_trigrams(size, threshold))
    keys_df = texts.withColumn("smaller", explode(lit(["left", "right"]))).withColumns(
        {
            "key": xxhash64("smaller", "width"),
            "rest": F.slice("grams", 1, max_missing + col("width")),
        }
    )
    for num_selected in range(max(_KEY_WIDTHS)):
        candidate_grams = when(col("width") > num_selected, col("rest")).otherwise(
            array(lit(""))
        )
        keys_df = keys_df.select(
            "*", posexplode(candidate_grams).alias("place", "gram")
        ).withColumns(
            {
                "key": xxhash64("key", "gram"),
                "rest": F.slice("rest", col("place") + 2, F.size("rest")),
            }
        )
        keys_df = keys_df.drop("place", "gram")
    return keys_df.select(*_prefix_columns(side, "id", "size", "sketch"), "key")
