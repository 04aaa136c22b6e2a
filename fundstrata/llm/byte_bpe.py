"""Byte-level BPE: encode texts to token ids with offsets, and decode ids to bytes and text.

The vocabulary represents each byte as one printable character. Inverting that mapping gives each token's bytes,
which need not align with character boundaries: one character may be split across several tokens.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from fundstrata.llm.buffers import Ragged, list_values, lengths_to_offsets, text_bytes
from fundstrata.llm.relational import select_id_and_text
from fundstrata.llm.tasks import map_chunks, cache_per_worker
from fundstrata.llm.word_encoder import CHUNK_BYTES, WordEncoder


def bytes_to_unicode() -> dict[int, str]:
    """Map bytes to characters: printable Latin-1 to itself, the rest to consecutive code points from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: chr(byte) for byte in printable} | {
        byte: chr(0x100 + i) for i, byte in enumerate(non_printable)
    }


class _Codec:
    def __init__(self, tokenizer_json: str):
        self.encoder = WordEncoder(tokenizer_json, specials_as_text=True)
        char_to_byte = {
            character: byte for byte, character in bytes_to_unicode().items()
        }
        tokenizer = self.encoder.tokenizer
        id_to_bytes = {
            idx: token.content.encode()
            for idx, token in tokenizer.get_added_tokens_decoder().items()
        }
        for token, idx in tokenizer.get_vocab().items():
            if idx not in id_to_bytes:
                id_to_bytes[idx] = bytes(char_to_byte[character] for character in token)
        # The last entry is the fallback for out-of-vocabulary ids.
        entries = [
            id_to_bytes.get(idx, "\ufffd".encode())
            for idx in range(max(id_to_bytes) + 2)
        ]
        self._tokens = pa.array(entries, pa.large_binary())
        self._token_lengths = text_bytes(self._tokens).lengths

    def offsets(self, texts: Ragged, ids: Ragged) -> tuple[Ragged, Ragged]:
        """Return each token's character offsets. A split character is included in the span of each of its tokens."""
        byte_offsets = lengths_to_offsets(self._token_lengths[ids.values])
        char_counts = lengths_to_offsets(texts.values & 0xC0 != 0x80)
        text_starts = np.repeat(char_counts[texts.offsets[:-1]], ids.lengths)
        starts = char_counts[byte_offsets[:-1] + 1] - 1 - text_starts
        ends = char_counts[byte_offsets[1:]] - text_starts
        return Ragged(starts.astype(np.int32), ids.offsets), Ragged(
            ends.astype(np.int32), ids.offsets
        )

    def decode(self, ids: Ragged) -> Ragged:
        unknown_id = len(self._tokens) - 1
        safe_ids = np.where(
            (ids.values >= 0) & (ids.values < unknown_id), ids.values, unknown_id
        ).astype(np.int32)
        tokens = text_bytes(self._tokens.take(safe_ids))
        return Ragged(tokens.values, tokens.offsets[ids.offsets])


def encode_texts(
    docs: DataFrame, tokenizer_json: str, *, round_trip: bool = False
) -> DataFrame:
    """Encode each row's full text, returning doc_id, token ``ids``, and ``starts`` and ``ends`` in code points.

    ``tokenizer_json`` defines a byte-level tokenizer. No special tokens are added, and any in the input are
    encoded as ordinary text. With ``round_trip``, the same task also decodes the ids into ``bytes``.

    Null or empty text produces no ids. Duplicate rows and null doc_ids are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    get_codec = cache_per_worker(docs.sparkSession, _Codec, tokenizer_json)

    def encode_chunk(chunk: pa.RecordBatch) -> list:
        texts = text_bytes(chunk["text"])
        ids = get_codec().encoder.encode(texts)
        columns = [
            chunk["doc_id"],
            *(rows.to_lists() for rows in (ids, *get_codec().offsets(texts, ids))),
        ]
        return (
            [*columns, get_codec().decode(ids).to_binary()] if round_trip else columns
        )

    schema = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
    return map_chunks(
        select_id_and_text(docs),
        encode_chunk,
        f"{schema}, bytes binary" if round_trip else schema,
        CHUNK_BYTES,
    )


def decode_ids(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode each (doc_id, ids) row, returning doc_id, the exact token ``bytes`` and the decoded ``text``.

    Bytes are concatenated before UTF-8 decoding, which restores split characters. Null ids, unknown ids and
    characters truncated at either end of the sequence become U+FFFD. A null list is treated as empty.
    """
    get_codec = cache_per_worker(df.sparkSession, _Codec, tokenizer_json)

    def decode_chunk(chunk: pa.RecordBatch) -> list:
        return [
            chunk["doc_id"],
            get_codec().decode(list_values(chunk["ids"])).to_binary(),
        ]

    decoded_df = map_chunks(
        df.select(col("doc_id").cast("long"), "ids"),
        decode_chunk,
        "doc_id long, bytes binary",
    )
    return decoded_df.withColumn("text", make_valid_utf8(col("bytes").cast("string")))
