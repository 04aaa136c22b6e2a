"""Word shingles and their b-bit MinHash signatures (Li and König, "b-bit minwise hashing", 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fundstrata.llm.buffers import (
    ODD_MULTIPLIER,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    text_bytes,
    word_hashes,
)

# Pairs estimated at more than this many standard deviations below the threshold are pruned without an exact check.
_TOLERANCE = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``percent``. A sketch has ``bands * band_rows`` MinHash values. Texts become candidates when all values in a band
    match; with the defaults, the false negative rate is about 2e-6 at the threshold and 5e-9 at 80% similarity.
    The signature keeps only the low ``bits`` bits of each value: 64 bytes by default.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    bits: int = 2

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or not 0 < self.percent <= 100:
            raise ValueError("bits must be 1, 2, 4 or 8, and percent from 1 to 100.")

    @property
    def size(self) -> int:
        """The number of MinHash values per sketch."""
        return self.bands * self.band_rows

    @property
    def lowest_bits(self) -> int:
        """A signed 64-bit mask that selects the lowest bit of every packed value."""
        return int.from_bytes(
            bytes([0xFF // (2**self.bits - 1)] * 8), "little", signed=True
        )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

        A text shorter than ``shingle_words`` yields one shingle of all its words; a text without words yields none.
        """
        words = word_hashes(text_bytes(pc.ascii_lower(texts)))
        # Zero-pad each text so that short texts still fill one shingle.
        pad_width = self.shingle_words - 1
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_width), 0)
        rolling_hashes = np.zeros(max(len(padded) - pad_width, 0), np.uint64)
        for shift in range(self.shingle_words):
            rolling_hashes *= ODD_MULTIPLIER
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
        counts = np.maximum(words.lengths - pad_width, words.lengths > 0)
        starts = words.offsets[:-1] + pad_width * np.arange(len(words))
        shingles = Ragged(
            mix64(rolling_hashes[concat_ranges(starts, counts)]),
            lengths_to_offsets(counts),
        )
        for row in range(len(shingles)):
            shingles[row].sort()
        is_first = run_start_mask(shingles.values)
        is_first[shingles.offsets[:-1][counts > 0]] = True
        return Ragged(
            shingles.values[is_first], lengths_to_offsets(is_first)[shingles.offsets]
        )

    def minima(self, sets: Ragged) -> np.ndarray:
        """Return a row of MinHash values per set, each from a different permutation of the odd 32-bit integers."""
        values = sets.values.astype(np.uint32) | 1
        non_empty = np.flatnonzero(sets.lengths)
        starts = sets.offsets[non_empty]
        permuted = np.empty_like(values)
        minima = np.zeros((self.size, len(sets)), np.uint64)
        for row, multiplier in enumerate(
            mix64(np.arange(self.size)).astype(np.uint32) | 1
        ):
            minima[row, non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return minima.T >> 1

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return a row of LSH bucket keys per set, one for each band."""
        keys = np.tile(mix64(np.arange(self.bands)), (len(minima), 1))
        for row in range(self.band_rows):
            keys = mix64(keys + minima[:, row :: self.band_rows])
        return keys.view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into a row of 64-bit words per set."""
        values_per_word = 64 // self.bits
        low_bits = np.pad(
            minima & 2**self.bits - 1, ((0, 0), (0, -self.size % values_per_word))
        )
        shifted = low_bits.reshape(len(minima), -1, values_per_word) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return np.bitwise_or.reduce(shifted, axis=2).view(np.int64)

    def mismatches(self, signature: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Count the packed values that differ between ``signature`` and each of ``others``."""
        diff_bits = (signature ^ others).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> 2**step
        return np.bitwise_count(diff_bits & self.lowest_bits % 2**64).sum(axis=-1)

    def estimate(self, mismatches):
        """Estimate Jaccard similarity from a mismatch count, correcting for chance collisions of the low bits."""
        return 1 - mismatches / (self.size * (1 - 2.0**-self.bits))

    def is_promising(self, mismatches):
        """Return whether the estimated similarity is above the threshold or within tolerance of it."""
        mismatch_prob = (1 - self.percent / 100) * (1 - 2.0**-self.bits)
        std_dev = math.sqrt(mismatch_prob * (1 - mismatch_prob) / self.size) / (
            1 - 2.0**-self.bits
        )
        return self.estimate(mismatches) >= self.percent / 100 - _TOLERANCE * std_dev

    def are_alike(self, intersection_size, size, other_size):
        """Return whether the exact Jaccard similarity meets the threshold, given the intersection and set sizes."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )
