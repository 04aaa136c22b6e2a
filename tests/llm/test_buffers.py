"""Tests for the array and query plan helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fundstrata.llm.buffers import text_bytes, word_hashes
from fundstrata.llm.relational import split_by_ids
from fundstrata.llm.tasks import iter_chunks
from fundstrata.operators.frames import local_frame
from tests.llm.corpus import documents, words_of
from tests.support import to_multiset


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"ab\x00é \n\x0b\x1c", "a" * 7, "a" * 31])).map(
            "".join
        )
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes = word_hashes(text_bytes(pa.array(["sliced off", *texts])[1:]))
    assert hashes.lengths.tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values, strict=True)))
    )


def test_chunk_size_is_bounded_without_splitting_long_rows():
    batch = pa.record_batch({"text": ["a" * 40] * 20 + ["b" * 1000, None, ""]})
    chunks = list(iter_chunks([batch[:0], batch], 200))
    assert pa.concat_batches(chunks) == batch
    assert max(np.array([chunk.num_rows for chunk in chunks])) <= 5


def test_split_by_ids_preserves_all_rows_and_has_no_false_negatives(spark):
    lookup_ids = [-(2**63), -1, 0, 63, 64, 2**63 - 1]
    docs_df = documents(spark, [(n, "") for n in [*lookup_ids, 1, 65, None]])
    candidates_df, unmatched_df = split_by_ids(
        docs_df, local_frame(spark, [(n,) for n in [*lookup_ids, None]], "doc_id long")
    )
    assert candidates_df.columns == unmatched_df.columns == docs_df.columns
    assert to_multiset(candidates_df.select("doc_id")) == to_multiset(
        (n,) for n in lookup_ids
    )
    assert to_multiset(unmatched_df.select("doc_id")) == to_multiset(
        [(1,), (65,), (None,)]
    )
