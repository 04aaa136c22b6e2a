"""Hashed deletion neighbourhoods and edit distance checks for word sequences."""

from collections.abc import Sequence

import numpy as np

from fundstrata.llm.buffers import ODD_MULTIPLIER, Ragged, mix64, concat_ranges

_INVERSE = pow(int(ODD_MULTIPLIER), -1, 2**64)


def _polynomial_hash_terms(lines: Ragged) -> np.ndarray:
    """Scale each word hash by a positional power of the multiplier. A line's terms sum to its polynomial hash."""
    powers = np.cumprod(np.full(lines.lengths.max(initial=0), ODD_MULTIPLIER))
    return lines.values * powers[concat_ranges(0, lines.lengths)]


def sequence_hashes(lines: Ragged) -> np.ndarray:
    """Compute an order-sensitive hash of each line's words."""
    return mix64(Ragged(_polynomial_hash_terms(lines), lines.offsets).sums()).view(
        np.int64
    )


def class_hashes(lines: Ragged, max_edits: int) -> list[np.ndarray]:
    """Compute blocking hashes such that any two lines within ``max_edits`` edits share at least one.

    Words are hash-partitioned into ``2 * max_edits + 1`` classes. An edit affects at most two classes, so
    at least one class contains the same words in both lines.
    """
    num_classes = 2 * max_edits + 1
    classes = ((lines.values >> 32) * num_classes >> 32).astype(np.uint8)
    return [
        mix64(
            Ragged(lines.values * (classes == class_id), lines.offsets).sums()
            + class_id
        ).view(np.int64)
        for class_id in range(num_classes)
    ]


def variant_keys(lines: Ragged, max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return (line index, key) for every variant. Lines share a key if and only if they are within ``max_edits``.

    A variant is a line with up to ``max_edits`` words deleted. A shared variant is not sufficient: "a b" and
    "b a" share "a" but are two edits apart. Each key therefore also encodes ``max_edits`` gap positions in the
    variant, including those left by deletions. Lines with the same key can differ only by one word per gap.

    A line of n words has 2n + 1 keys for one edit and about 2n^2 for two. Each key is computed in constant time.
    """
    sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(_polynomial_hash_terms(lines))]
    )
    line_idx, start = np.arange(len(lines)), lines.offsets[:-1]
    keys, num_deleted = sums[lines.offsets[1:]] - sums[start], np.zeros(
        len(lines), np.int64
    )
    # Each deletion shifts the following words left by one position, which divides their terms by the multiplier.
    scales = np.array(
        [pow(_INVERSE, exponent, 2**64) for exponent in range(max_edits + 1)], np.uint64
    )
    for _ in range(max_edits):
        # Enumerate left to right: an even step selects the gap before a word; an odd step also deletes that word.
        num_choices = 2 * (lines.offsets[line_idx + 1] - start) + 1
        steps = concat_ranges(2 * start, num_choices)
        line_idx, keys, num_deleted = (
            np.repeat(values, num_choices) for values in (line_idx, keys, num_deleted)
        )
        word_idx = steps >> 1
        is_deletion = steps & 1
        total = sums[lines.offsets[line_idx + 1]]
        keys += (
            mix64(word_idx - lines.offsets[line_idx] - num_deleted)
            - (total - sums[word_idx]) * scales[num_deleted]
        )
        start, num_deleted = word_idx + is_deletion, num_deleted + is_deletion
        keys += (total - sums[start]) * scales[num_deleted]
    return line_idx, keys.view(np.int64)


def is_within_edit_distance(first: Sequence, second: Sequence, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``."""
    if abs(len(first) - len(second)) > max_edits:
        return False
    mismatch = next(
        (i for i, (a, b) in enumerate(zip(first, second, strict=False)) if a != b), None
    )
    if mismatch is None:
        return True
    return max_edits > 0 and any(
        is_within_edit_distance(
            first[mismatch + a :], second[mismatch + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )
