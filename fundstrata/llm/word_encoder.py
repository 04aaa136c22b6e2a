"""Tokenize Arrow batches with the ``tokenizers`` library, caching the token ids of each distinct word."""

import os
import string
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundstrata.llm.buffers import Ragged, hash_spans, list_values

CHUNK_BYTES = 3 << 20
MAX_CACHED_WORDS = 2_000_000

# Latin, Greek and Cyrillic code points. None of these letters composes with the preceding one under normalisation.
_ALPHABETS = [*range(0x41, 0x250), *range(0x386, 0x500)]

# Possible first bytes of a whitespace character: ASCII control characters, space, and four UTF-8 lead bytes.
_MAY_START_SPACE = np.zeros(256, bool)
_MAY_START_SPACE[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def read_definition(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer JSON file from ``directory`` (default: $TOKENIZER_DIR). Executors do not need the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def _build_char_mapping(tokenizer: Tokenizer) -> dict[int, str]:
    """Map the leading space and each letter that does not split a word to its normalised, pre-tokenized form."""

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text)
            if tokenizer.normalizer is not None
            else text
        )
        return [
            segment for segment, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    added_tokens = (
        token.content.strip() for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(map(str.isalpha, added_tokens)):
        return {}
    prefix = pre_tokenize(" a")[0]
    probes = {
        letter: pre_tokenize(f" a{letter}")
        for letter in filter(str.isalpha, map(chr, _ALPHABETS))
    }
    letter_map = {
        ord(letter): splits[0].removeprefix(prefix)
        for letter, splits in probes.items()
        if len(splits) == 1
    }
    return {ord(" "): prefix.removesuffix("a"), **letter_map}


class WordEncoder:
    """A caching encoder that produces the same ids as tokenizing the full text, at a fraction of the cost.

    Text is split before each space followed by a visible character, and between an ASCII letter and punctuation or
    a newline. The tokenizer must encode the two sides of such a split independently, as byte-level and word-level
    BPE do. Token ids for up to ``capacity`` segments are cached by 64-bit hash, so only cache misses are tokenized.
    """

    def __init__(
        self,
        tokenizer_json: str,
        specials_as_text: bool = False,
        capacity: int = MAX_CACHED_WORDS,
    ):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_token_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        delimiters = {*string.punctuation, "\n"}.difference(added_token_chars)
        self._ends_word = np.isin(
            np.arange(256), [ord(delimiter) for delimiter in delimiters]
        )
        self._spelling = _build_char_mapping(self.tokenizer)
        self._capacity = capacity
        self._ids = pa.array([], pa.list_(pa.int32()))
        # Cache index: sorted segment hashes and the position of each one's token ids in ``_ids``.
        self._hashes = np.empty(0, np.uint64)
        self._slots = np.empty(0, np.int32)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each UTF-8 text, without adding special tokens."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[space_offsets[~_MAY_START_SPACE[data[space_offsets + 1]]]] = True
        delimiter_offsets = np.flatnonzero(self._ends_word[data])
        is_boundary[delimiter_offsets[_IS_LETTER[data[delimiter_offsets - 1]]]] = True
        is_boundary[texts.offsets] = True
        segments = Ragged(data, np.flatnonzero(is_boundary))
        slots = self._look_up(segments)
        ids = list_values(self._ids.take(slots))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(segments.offsets, texts.offsets)]
        )

    def _look_up(self, segments: Ragged) -> np.ndarray:
        """Return the cache slot of each segment, tokenizing and caching any misses."""
        if len(self._ids) > self._capacity:
            self._forget_later_half()
        codes, hashes = pd.factorize(
            hash_spans(segments.values, segments.offsets[:-1], segments.offsets[1:]),
            sort=True,
        )
        positions = np.searchsorted(self._hashes, hashes)
        is_cached = positions < len(self._hashes)
        is_cached[is_cached] = self._hashes[positions[is_cached]] == hashes[is_cached]
        misses = np.flatnonzero(~is_cached)
        slots = np.empty(len(hashes), np.int32)
        slots[is_cached], slots[misses] = self._slots[positions[is_cached]], len(
            self._ids
        ) + np.arange(len(misses))

        index_by_code = np.empty(len(hashes), np.int64)
        index_by_code[codes] = np.arange(len(codes))
        words = segments.take(index_by_code[misses]).to_binary().cast(pa.large_string())
        self._ids = pa.concat_arrays([self._ids, self._tokenize(words).to_lists()])
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._slots = np.insert(self._slots, positions[misses], slots[misses])
        return slots[codes]

    def _tokenize(self, words: pa.Array) -> Ragged:
        """Tokenize words, calling the model directly (3x faster) for a space followed only by mapped letters."""
        letters = "".join(map(chr, self._spelling)).strip()
        fast_path_mask = pc.match_substring_regex(
            words, rf"\A [{letters}]+\z" if letters else r"\A\z"
        )
        encode = self.tokenizer.encode
        model_tokenize = self.tokenizer.model.tokenize
        char_mapping = self._spelling
        ids, offsets = [], [0]
        for word, use_fast_path in zip(
            np.asarray(words), np.asarray(fast_path_mask).tolist(), strict=True
        ):
            if use_fast_path:
                ids += [
                    token.id for token in model_tokenize(word.translate(char_mapping))
                ]
            else:
                ids += encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.array(offsets))

    def _forget_later_half(self) -> None:
        """Evict the newest entries down to half capacity. Frequent words appear early, so nearly all stay cached."""
        keep = self._slots < self._capacity // 2
        self._hashes, self._slots, self._ids = (
            self._hashes[keep],
            self._slots[keep],
            self._ids[: self._capacity // 2],
        )
