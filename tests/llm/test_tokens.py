"""Tests for byte-level BPE against tiktoken, and for sequence packing against per-document encoding."""

import base64
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from fundstrata.llm.buffers import text_bytes
from fundstrata.llm.byte_bpe import decode_ids, encode_texts
from fundstrata.llm.packing import (
    PIECE_SCHEMA,
    power_of_two_lengths,
    bucket_pieces,
    tokenize_and_split,
    write_buckets,
)
from fundstrata.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fundstrata.llm.word_encoder import WordEncoder, read_definition
from fundstrata.operators.frames import local_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_words
from tests.support import to_multiset, collect_tuples

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENTS = [
    *"   \n\t\r\x0b\x1c\x85\xa0  　aZΣé́日😀7!.,'",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def random_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def ranks() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    token_ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_word_encoder_matches_tokenizer_despite_cache_eviction(name):
    encoder = WordEncoder(read_definition(name), capacity=300)
    tokenizer = Tokenizer.from_str(read_definition(name))
    rng = random.Random(0)
    characters = [*map(chr, range(0x20, 0x530)), *" " * 300]
    texts = random_edge_case_texts(4000) + [
        "".join(rng.choices(characters, k=60)) for _ in range(2000)
    ]
    for batch in (texts[start : start + 100] for start in range(0, len(texts), 80)):
        token_ids = encoder.encode(text_bytes(pa.array(batch)))
        expected = tokenizer.encode_batch(batch, add_special_tokens=False)
        assert [token_ids[n].tolist() for n in range(len(batch))] == [
            encoding.ids for encoding in expected
        ]


def test_encoding_matches_reference_ids_and_offsets_and_round_trips(spark, ranks):
    definition = read_definition(BYTE_TOKENIZER)
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        *random_edge_case_texts(200),
        " ".join(random_words(random.Random(1), 50_000)),
    ]
    encoded_df = encode_texts(
        documents(spark, [*enumerate(texts), (3, texts[3])]),
        definition,
        round_trip=True,
    )
    rows = encoded_df.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == ranks.encode_ordinary(text) and row.bytes == text.encode()
        assert (
            list(zip(row.starts, row.ends, strict=True))
            == tokenizer.encode(text).offsets
        )
    assert dict(collect_tuples(decode_ids(encoded_df, definition).drop("bytes"))) == {
        n: t or "" for n, t in enumerate(texts)
    }


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(spark, ranks):
    emoji_ids = ranks.encode_ordinary("😀")
    letter_ids = ranks.encode_ordinary("a")
    sequences = [
        emoji_ids,
        letter_ids + emoji_ids[:1],
        emoji_ids[1:] + letter_ids,
        [-1, None, 10**9, *letter_ids],
        None,
        [50256],
    ]
    df = local_frame(spark, enumerate(sequences), "doc_id long, ids array<int>")
    texts = collect_tuples(
        decode_ids(df, read_definition(BYTE_TOKENIZER)).orderBy("doc_id").select("text")
    )
    assert [text for (text,) in texts] == [
        "😀",
        "a�",
        "�a",
        "�" * 3 + "a",
        "",
        "<|endoftext|>",
    ]


def test_lengths_decompose_into_powers_of_two():
    lengths = power_of_two_lengths(np.array([1, 8, 13, 27]), 8)
    assert [lengths[n].tolist() for n in range(4)] == [
        [1],
        [8],
        [8, 4, 1],
        [8, 8, 8, 2, 1],
    ]


def test_written_buckets_contain_each_token_exactly_once(
    spark, many_partitions, tmp_path
):
    definition = read_definition(WORD_TOKENIZER)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_edge_case_texts(50),
        " ".join(random_words(random.Random(2), 20_000)),
    ]
    write_buckets(
        documents(spark, enumerate(texts)),
        definition,
        1,
        str(tmp_path / "buckets"),
        max_length=64,
    )
    pieces = spark.read.parquet(str(tmp_path / "buckets")).collect()
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)
    assert {piece.length for piece in pieces} == {1, 2, 4, 8, 16, 32, 64}
    reassembled_ids = [[] for _ in texts]
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(reassembled_ids[piece.doc_id])
        reassembled_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = Tokenizer.from_str(definition).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert reassembled_ids == [[*encoding.ids, 1] for encoding in expected]
    assert all(
        piece.doc_tokens == len(reassembled_ids[piece.doc_id]) for piece in pieces
    )


def test_sequence_ids_are_unique_for_duplicate_rows_and_independent_of_partitioning(
    spark,
):
    docs = documents(
        spark,
        [
            (1, "a b"),
            (1, "a b"),
            (None, None),
            *enumerate(random_edge_case_texts(20), start=2),
        ],
    )
    pieces_df = tokenize_and_split(docs, read_definition(WORD_TOKENIZER), 1)
    first, second = (
        to_multiset(bucket_pieces(pieces_df.repartition(num_partitions)))
        for num_partitions in (1, 4)
    )
    assert first == second and len({row[-1] for row in first}) == first.total()


def test_handles_empty_input_and_rejects_non_power_of_two_max_length(spark):
    empty_df = documents(spark, [])
    definition = read_definition(BYTE_TOKENIZER)
    assert (
        encode_texts(empty_df, definition).isEmpty()
        and bucket_pieces(tokenize_and_split(empty_df, definition, 1)).isEmpty()
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_and_split(empty_df, definition, 1, max_length=100)


def test_null_doc_ids_are_spread_across_blocks_with_deterministic_sequence_ids(spark):
    pieces_df = local_frame(
        spark,
        [(None, 0, 1, 1, token_id.to_bytes(4, "little")) for token_id in range(400)],
        PIECE_SCHEMA,
    )
    bucketed_df = bucket_pieces(pieces_df, blocks=8)
    assert (
        max(
            row["count"]
            for row in bucketed_df.groupBy(bucketed_df.sequence_id % 8)
            .count()
            .collect()
        )
        < 100
    )
    assert to_multiset(bucketed_df) == to_multiset(
        bucket_pieces(pieces_df.repartition(5), blocks=8)
    )
