"""End-to-end tests for the corpus pipeline. All texts and the password are synthetic."""

import random
import zlib

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from fundstrata.llm.queries import WORD_TOKENIZER
from fundstrata.llm.word_encoder import read_definition
from fundstrata.session import materialize
from tests.llm.corpus import documents
from tests.llm.test_language_id import LABELLED_SCHEMA, random_sentence
from tests.support import collect_tuples


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(1)
    rows = [
        (n, random_sentence(rng, language, 60), language)
        for n, language in enumerate(["aa", "bb", "cc"] * 20)
    ]
    words = rows[2][1].split()
    unique_line = random_sentence(rng, "aa", 50)
    long_text = random_sentence(rng, "bb", 30_000)
    rows += [
        (100, "12345 !!!", "aa"),
        (101, None, None),
        (102, rows[0][1], "aa"),
        (103, f"{rows[3][1]} kaki\n{unique_line}", "aa"),
        # Near-duplicate: its lines are unique, but its shingles match an existing document.
        (104, " ".join(words[:30]) + "\n" + " ".join(words[30:]), None),
        (105, f"{long_text} password=made-up-password", "bb"),
        rows[5],
    ]
    docs = documents(spark, rows, LABELLED_SCHEMA).withColumn(
        "n_chars", length("text").cast("long")
    )
    expected_dtypes, dropped_ids = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == expected_dtypes
        dropped_ids.append(
            sorted(
                n
                for (n,) in collect_tuples(
                    input_df.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            )
        )
    assert dropped_ids == [[100, 101], [102], [5, 104], []]
    assert docs.filter(
        "n_chars <> length(text) OR score <> 'extra' OR `a.b` <> 'extra'"
    ).isEmpty()
    texts = dict(collect_tuples(docs.select("doc_id", "text")))
    assert texts == {n: text for n, text, _ in rows[:60]} | {
        103: unique_line,
        105: f"{long_text} password=[REDACTED]",
    }

    tokenizer = Tokenizer.from_str(read_definition(WORD_TOKENIZER))
    token_ids = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text in texts.items()
    }
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "unused").collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert (
            np.frombuffer(piece.ids, "<u4").tolist()
            == token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.ids_crc32 == zlib.crc32(piece.ids)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, [], LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
