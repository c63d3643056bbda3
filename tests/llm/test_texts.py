import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakesteward.llm.arrays import hash_ngrams, sliding_minima
from lakesteward.llm.rows import wrap_rows, unwrap_rows
from lakesteward.llm.texts import WORD_PATTERN, Texts, slice_bounds
from tests.llm.corpora import documents

TEXTS = st.lists(st.none() | st.text("ab\0é  \t\n\x0b\x1c", max_size=40), min_size=1)


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_distinct_words_get_distinct_codes(texts):
    words = Texts.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    expected = [re.findall(WORD_PATTERN, text or "") for text in texts]
    flat_words = [word.encode() for tokens in expected for word in tokens]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert words.texts.cut(words.starts, words.ends) == flat_words
    assert words.first_uses().counts.tolist() == [
        len(set(tokens)) for tokens in expected
    ]
    for codes in (words.hashes.tolist(), words.numbers().tolist()):
        assert (
            len(set(codes)) == len(set(flat_words)) == len(set(zip(codes, flat_words)))
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 12))
def test_sliding_window_operations_match_brute_force(values, length):
    windows = [tuple(values[i : i + length]) for i in range(len(values) - length + 1)]
    assert sliding_minima(np.array(values), length).tolist() == [
        min(window) for window in windows
    ]
    hashes = hash_ngrams(np.array(values), length).tolist()
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_slices_cover_every_row_once():
    texts = pa.array([None, "a" * 25, "", "b", "c" * 9, "d"])
    assert [
        text for bounds in slice_bounds(texts, 10) for text in texts[bounds]
    ] == list(texts)


def test_unwrap_rows_replaces_existing_column_case_insensitively(spark):
    wrapped = wrap_rows(
        documents(spark, [(1, "x", "y")], "doc_id long, Score string, row string")
    )
    result = unwrap_rows(wrapped, score=wrapped.row.doc_id + 1)
    assert result.first().asDict() == {"doc_id": 1, "score": 2, "row": "y"}
