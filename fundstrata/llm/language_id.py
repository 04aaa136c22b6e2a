"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017. It is trained by
stochastic gradient descent on a bounded sample of labelled texts. Part of that sample is held out for
probability calibration, and predictions below a confidence threshold are rejected.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    make_valid_utf8,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from fundstrata.llm.buffers import (
    ODD_MULTIPLIER,
    Ragged,
    list_values,
    text_bytes,
    sliding_byte_windows,
)
from fundstrata.llm.tasks import map_chunks, map_texts
from fundstrata.operators.frames import collect_at_most
from fundstrata.session import materialize

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.65

_LETTER = r"\p{L}"
_LONGEST_SUBWORD = 5
_MAX_LANGUAGES = 2_000
_CALIBRATION_SHARE = 5

# Every ASCII character other than a lowercase letter is a word delimiter.
_WORD_BYTES = np.array(
    [byte if byte >= 0x80 or chr(byte).islower() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    At most ``max_examples`` labelled texts are used, with an equal quota per language. Each is collected as
    ``draws`` subwords sampled from the whole text, of which each gradient step uses ``draws_per_step``.
    """

    max_examples: int = 12_000
    draws: int = 256
    draws_per_step: int = 32
    bucket_bits: int = 17
    dimensions: int = 16
    epochs: int = 8
    min_steps: int = 400
    batch_size: int = 64
    learning_rate: float = 1.0


def _hash_subwords(texts: pa.Array, bucket_bits: int) -> Iterator[Ragged]:
    """Yield the subword hash buckets for each length, starting at 2 bytes. Spaces mark word boundaries."""
    lowered = pc.utf8_lower(texts.fill_null("")).cast(pa.string())
    padded = text_bytes(pc.binary_join_element_wise("", lowered, "", " "))
    data = _WORD_BYTES.take(padded.values)
    in_word = np.append(data != 0x20, np.zeros(_LONGEST_SUBWORD, bool))
    byte_windows = sliding_byte_windows(data).copy()
    valid = (in_word[:-1] | in_word[1:])[: len(data)]
    for length in range(2, _LONGEST_SUBWORD + 1):
        starts = np.flatnonzero(valid)
        buckets = byte_windows.take(starts)
        buckets &= (1 << 8 * length) - 1
        buckets *= ODD_MULTIPLIER
        buckets >>= 64 - bucket_bits
        yield Ragged(buckets.view(np.int64), np.searchsorted(starts, padded.offsets))
        valid &= in_word[length - 1 :][: len(data)]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """A trained model: ``embeddings`` has a column per hash bucket, and ``weights`` a column per language.

    The logits of a text with n subwords are scaled by ``sharpness * n / (n + half_trust)``, so that short
    texts get lower confidence than long ones.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the uncalibrated logits and the subword count of each full text."""
        sums = np.zeros((len(texts), len(self.embeddings)))
        counts = np.zeros(len(texts))
        for buckets in _hash_subwords(texts, self.embeddings.shape[1].bit_length() - 1):
            counts += buckets.lengths
            for dimension, values in enumerate(self.embeddings):
                sums[:, dimension] += Ragged(
                    values.take(buckets.values), buckets.offsets
                ).sums()
        return (sums / np.maximum(counts, 1)[:, None]) @ self.weights, counts

    def probabilities(self, logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits
            * (self.sharpness * counts / np.maximum(counts + self.half_trust, 1))[
                :, None
            ]
        )

    def predict(self, text: Column, min_confidence: float = MIN_CONFIDENCE) -> Column:
        """Return a struct of the most likely language ``lang_pred``, its probability ``score``, and ``rejected``.

        Ties go to the language that sorts first. A text that is null or has no letters is labelled ``und`` with
        score 0 and rejected. The same applies to every text if the model has no languages.
        """

        def predict_batch(texts: pa.Array) -> pa.Array:
            best_indices = np.full(len(texts), len(self.languages))
            scores = np.zeros(len(texts))
            if self.languages:
                valid_indices = np.flatnonzero(
                    pc.match_substring_regex(texts, _LETTER).fill_null(False)
                )
                probs = self.probabilities(*self.logits(texts))[valid_indices]
                best_indices[valid_indices], scores[valid_indices] = probs.argmax(
                    axis=1
                ), probs.max(axis=1)
            labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
            rejected = (scores < min_confidence) | (scores == 0)
            return pa.StructArray.from_arrays(
                [labels, scores, rejected], ["lang_pred", "score", "rejected"]
            )

        return map_texts(
            text, predict_batch, "lang_pred string, score double, rejected boolean"
        )


def fit_identifier(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train a model on ``text`` and ``lang``, dropping duplicates and rows with a null language or no letters.

    Training is deterministic regardless of how the input is partitioned.
    """
    sample_df = materialize(_sample_examples(labelled_df, config.max_examples))

    def sample_subwords(chunk: pa.RecordBatch) -> list:
        by_length = list(_hash_subwords(chunk["text"], config.bucket_bits))
        sampled = [
            np.random.default_rng(seed).choice(
                np.concatenate([buckets[i] for buckets in by_length]), config.draws
            )
            for i, seed in enumerate(chunk["example"].to_pylist())
        ]
        return [chunk["example"], chunk["lang"], pa.array(sampled)]

    examples = (
        map_chunks(
            sample_df, sample_subwords, "example long, lang string, subwords array<int>"
        )
        .toArrow()
        .sort_by("example")
    )
    if not examples.num_rows:
        return LanguageIdentifier(
            (), np.zeros((0, 1), np.float32), np.zeros((0, 0), np.float32)
        )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    subwords = list_values(examples["subwords"].combine_chunks()).values.reshape(
        len(labels), config.draws
    )
    is_held_out = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_held_out[
            np.flatnonzero(labels == label)[
                _CALIBRATION_SHARE - 1 :: _CALIBRATION_SHARE
            ]
        ] = True

    embeddings, weights = _train_sgd(
        subwords[~is_held_out], labels[~is_held_out], len(languages), config
    )
    if len(languages) < config.dimensions:
        # The model is linear, so folding the weights into the embeddings gives the same logits with fewer lookups.
        embeddings = embeddings @ weights
        weights = np.eye(len(languages), dtype=np.float32)
    model = LanguageIdentifier(
        tuple(languages), np.ascontiguousarray(embeddings.T), weights
    )
    return _calibrate(model, sample_df, examples["example"].to_numpy()[is_held_out])


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` distinct (example, lang, text) rows by hash. The hash is also the example id."""
    valid_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text").alias("text")
    ).filter(col("lang").isNotNull())
    lang_counts = collect_at_most(
        valid_df.groupBy("lang").count(), _MAX_LANGUAGES, "different languages"
    )
    fractions = map_from_arrays(
        lit([row.lang for row in lang_counts]).cast("array<string>"),
        lit(
            [max_examples / len(lang_counts) / row["count"] for row in lang_counts]
        ).cast("array<double>"),
    )
    hashed_df = valid_df.withColumn(
        "example", shiftrightunsigned(xxhash64("lang", "text"), 1)
    )
    priority = col("example") / 2.0**63 / fractions[col("lang")]
    sample_df = materialize(
        hashed_df.filter((priority <= 1) & col("text").rlike(_LETTER)).distinct()
    )
    # Hash sampling meets the limit only on average, so enforce it here without sorting the text column.
    return sample_df.join(
        broadcast(sample_df.orderBy(priority).limit(max_examples).select("example")),
        "example",
    )


def _train_sgd(
    subwords: np.ndarray, labels: np.ndarray, n_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Minimise cross-entropy using mini-batch SGD, with a learning rate that decays linearly to 0.

    Embeddings are initialised to zero, so subwords unseen in training do not favour any language.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    weights = rng.normal(0, 0.5, (config.dimensions, n_classes)).astype(np.float32)
    n_steps = max(config.min_steps, config.epochs * len(labels) // config.batch_size)
    for step in range(n_steps):
        lr = config.learning_rate * (1 - step / n_steps)
        rows = rng.integers(len(labels), size=config.batch_size)
        batch = subwords[
            rows[:, None],
            rng.integers(config.draws, size=(len(rows), config.draws_per_step)),
        ]
        hidden = embeddings[batch].mean(axis=1)
        error = _softmax(hidden @ weights)
        error[np.arange(len(rows)), labels[rows]] -= 1
        updates = np.repeat(
            error @ weights.T * (lr / config.draws_per_step),
            config.draws_per_step,
            axis=0,
        )
        flat_indices = batch.reshape(-1, 1) * config.dimensions + np.arange(
            config.dimensions
        )
        np.subtract.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ error * (lr / len(rows))
    return embeddings, weights


def _calibrate(
    model: LanguageIdentifier, sample_df: DataFrame, held_out_ids: np.ndarray
) -> LanguageIdentifier:
    """Return the model with the logit scaling that minimises log loss on the full held-out texts."""
    if not len(held_out_ids):
        return model

    def compute_logits(chunk: pa.RecordBatch) -> list:
        chunk = chunk.filter(np.isin(chunk["example"].to_numpy(), held_out_ids))
        logits, counts = model.logits(chunk["text"])
        return [
            chunk["example"],
            chunk["lang"],
            pa.array(list(logits), pa.list_(pa.float64())),
            counts,
        ]

    schema = "example long, lang string, logits array<double>, subwords double"
    held_out = (
        map_chunks(sample_df, compute_logits, schema).toArrow().sort_by("example")
    )
    logits = list_values(held_out["logits"].combine_chunks()).values.reshape(
        held_out.num_rows, -1
    )
    counts = held_out["subwords"].to_numpy()
    one_hot = held_out["lang"].to_numpy()[:, None] == np.array(model.languages, object)
    # Add-one label smoothing; otherwise a sample with no errors would push the probabilities to 0 and 1.
    targets = (one_hot * len(one_hot) + 1) / (len(one_hot) + len(model.languages))

    def log_loss(candidate: LanguageIdentifier) -> float:
        return -np.sum(targets * np.log(candidate.probabilities(logits, counts) + 1e-9))

    param_grid = [
        (2 ** (step / 2), damping)
        for step in range(-4, 9)
        for damping in (0, 8, 32, 128, 512)
    ]
    return min(
        (
            replace(model, sharpness=scale, half_trust=damping)
            for scale, damping in param_grid
        ),
        key=log_loss,
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return (doc_id, lang_pred, score, rejected) for every input row, based only on its full text.

    See :meth:`LanguageIdentifier.predict` for null texts and ties. Duplicate rows and null ids pass through,
    other columns are ignored, and empty input gives empty output.
    """
    predictions_df = docs.select(
        "doc_id", model.predict(col("text"), min_confidence).alias("prediction")
    )
    return predictions_df.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageIdentifier, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop the rows that the model rejects, leaving all columns unchanged."""
    return docs.filter(~model.predict(col("text"), min_confidence)["rejected"])
