"""Deduplicate passages across documents with Aho-Corasick automata, keeping the earliest document's.

A single automaton for all repeated passages would exceed executor memory, and scanning the corpus
once per automaton would be quadratic. Instead, ``repeats`` scans the documents once and sends each
shard only the segments that could contain one of its passages. Each shard verifies its repeated
passages, compiles them into an automaton and finds every occurrence.
"""

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakesteward.llm.arrays import hash_ngrams, runs, mix64
from lakesteward.llm.repeats import RepeatSearch, split_around_spans
from lakesteward.llm.rows import wrap_rows, unwrap_rows
from lakesteward.llm.tasks import map_texts
from lakesteward.llm.texts import Texts, Tokens

_RESULT_TYPES = {"n_words": "long", "n_removed": "long", "kept_text": "string"}

# Encode each word as two characters from disjoint alphabets. This makes the automaton a third the
# size of one over raw text, aligns matches to word boundaries, and limits the root's fan-out.
_LETTERS_PER_WORD = 2
_FIRST_LETTERS = 128


def remove_repeated_phrases(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Adds the removed byte ``spans``, ``n_words``, ``n_removed`` and ``kept_text`` (the remaining
    words joined by single spaces). Words are compared exactly, ignoring the whitespace between
    them, and always against the original input. Duplicates within a document, or between rows with
    the same id, are kept. Null and empty texts have no words and yield an empty ``kept_text``.
    """
    search = RepeatSearch(
        Texts.words, min_words, (min_words + 4) // 5, _occurs_in_earlier_document
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    cleaned = wrap_rows(
        search.with_spans(docs),
        left=map_texts(_remove_word_spans, schema, "text", "spans"),
    )
    return unwrap_rows(cleaned, **{name: col("left")[name] for name in _RESULT_TYPES})


def _occurs_in_earlier_document(
    shard: pa.Table, words: Tokens, length: int
) -> np.ndarray:
    word_ids = words.numbers()
    encoded_text = _spelled(word_ids)
    doc_ordinals = shard["ordinal"].to_numpy()[words.owners]
    _, window_starts = words.windows(length)
    passages = _find_repeated_passages(
        encoded_text, word_ids, doc_ordinals, window_starts, length
    )
    passage_ids, match_starts, match_lengths = _find_occurrences(passages, encoded_text)

    within_segment = (
        words.owners[match_starts] == words.owners[match_starts + match_lengths - 1]
    )
    earliest_docs = np.full(len(passages), np.iinfo(np.int64).max)
    np.minimum.at(
        earliest_docs,
        passage_ids[within_segment],
        doc_ordinals[match_starts[within_segment]],
    )
    is_duplicate = within_segment & (
        doc_ordinals[match_starts] > earliest_docs[passage_ids]
    )

    start_counts = np.bincount(match_starts[is_duplicate], minlength=len(word_ids) + 1)
    end_counts = np.bincount(
        (match_starts + match_lengths - length + 1)[is_duplicate],
        minlength=len(word_ids) + 1,
    )
    return np.cumsum(start_counts - end_counts)[window_starts] > 0


def _spelled(word_ids: np.ndarray) -> str:
    high, low = np.divmod(word_ids, _FIRST_LETTERS)
    code_points = np.column_stack([1 + low, 1 + _FIRST_LETTERS + high]).astype("<u4")
    return code_points.tobytes().decode("utf-32-le", "surrogatepass")


def _find_repeated_passages(
    encoded_text: str,
    word_ids: np.ndarray,
    doc_ordinals: np.ndarray,
    window_starts: np.ndarray,
    length: int,
) -> list[str]:
    """Return distinct passages that occur in multiple documents and cover every repeated window.

    Each window is matched by hash to a candidate original in the earliest document. Adjacent
    windows with adjacent originals are merged into one passage, then verified by exact comparison.
    """
    hashes = hash_ngrams(mix64(word_ids), length)[window_starts]
    doc_order = np.argsort(doc_ordinals[window_starts], kind="stable")
    _, first_indices, hash_groups = np.unique(
        hashes[doc_order], return_index=True, return_inverse=True
    )
    original_starts = np.empty_like(window_starts)
    original_starts[doc_order] = window_starts[doc_order[first_indices[hash_groups]]]

    is_duplicate = doc_ordinals[original_starts] < doc_ordinals[window_starts]
    duplicate_starts = window_starts[is_duplicate]
    original_starts = original_starts[is_duplicate]
    indices = np.arange(len(duplicate_starts))
    run_starts, run_lengths = runs(
        duplicate_starts - indices, original_starts - indices
    )
    candidates = np.column_stack(
        [
            duplicate_starts[run_starts],
            original_starts[run_starts],
            run_lengths + length - 1,
        ]
    )
    verified = {
        passage
        for start, original_start, size in (_LETTERS_PER_WORD * candidates).tolist()
        if encoded_text.startswith(
            passage := encoded_text[start : start + size], original_start
        )
    }
    return list(verified)


def _find_occurrences(
    passages: list[str], encoded_text: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index, word offset and word count of every match, including overlaps."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage_id, passage in enumerate(passages):
        automaton.add_word(passage, passage_id)
    automaton.make_automaton()
    matches = automaton.iter(encoded_text) if passages else ()
    end_indices, passage_ids = np.fromiter(matches, np.dtype((np.int64, 2))).T
    match_lengths = np.array(
        [len(passage) // _LETTERS_PER_WORD for passage in passages], np.int64
    )[passage_ids]
    return (
        passage_ids,
        (end_indices + 1) // _LETTERS_PER_WORD - match_lengths,
        match_lengths,
    )


def _remove_word_spans(texts: Texts, spans: pa.Array) -> list[tuple[int, int, str]]:
    results = []
    for word_count, parts in zip(
        texts.words().counts.tolist(), split_around_spans(texts, spans)
    ):
        remaining_words = b" ".join(parts).split()
        results.append(
            (
                word_count,
                word_count - len(remaining_words),
                b" ".join(remaining_words).decode(errors="replace"),
            )
        )
    return results
