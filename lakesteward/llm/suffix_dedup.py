"""Deduplicate long byte substrings using longest-previous-factor (LPF) arrays.

The longest previous factor of a position is the longest string that starts both there and at an
earlier position. In suffix order, the best earlier match is the nearest entry on either side with a
smaller position (Crochemore and Ilie, 2008). No global suffix array is built: ``repeats``
partitions the suffixes so that any two with a long enough common prefix are co-located in a shard.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from lakesteward.llm.repeats import RepeatSearch, split_around_spans
from lakesteward.llm.rows import DOCUMENT_KEY
from lakesteward.llm.tasks import map_texts
from lakesteward.llm.texts import Texts, Tokens


def find_repeated_bytes(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Add ``spans``: the maximal UTF-8 byte ranges (``start``, ``end``) that repeat earlier text.

    A byte is in a span if it is covered by a substring of ``min_bytes`` that also starts in an
    earlier document or earlier in its own, even if the two overlap. Matches never cross documents
    and are all evaluated against the original input. Null, empty and shorter texts have no spans.
    Different texts with the same id are ordered by hash; duplicate rows do not match each other.
    """
    search = RepeatSearch(
        Texts.single_bytes, min_bytes, (min_bytes + 2) // 3, _has_earlier_occurrence
    )
    return search.with_spans(docs)


def bytes_outside_spans(
    text_column: str = "text", spans_column: str = "spans"
) -> Column:
    """Return exactly the bytes outside the spans. A span may begin or end inside a character."""

    def remove_spans(texts: Texts, spans: pa.Array) -> list[bytes]:
        return [b"".join(parts) for parts in split_around_spans(texts, spans)]

    return map_texts(remove_spans, "binary", text_column, spans_column)


def text_outside_spans(
    text_column: str = "text", spans_column: str = "spans"
) -> Column:
    """Return valid UTF-8 text containing only the characters entirely outside the spans."""

    def remove_spans(texts: Texts, spans: pa.Array) -> list[str]:
        return [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in split_around_spans(texts, spans)
        ]

    return map_texts(remove_spans, "string", text_column, spans_column)


def suffix_array(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of the suffixes by their first ``depth`` bytes, and their LCP array.

    LCP entry ``i`` is the common prefix length of the suffixes ranked ``i`` and ``i + 1``.
    """
    padded = data + bytes(8)
    prefixes = sliding_window_view(np.frombuffer(padded, np.uint8), depth)
    int_prefixes = np.ndarray(len(padded) - 7, ">u8", padded, strides=1)
    # Presort by integer prefix so that the much slower string sort gets nearly sorted input.
    order = np.argsort(int_prefixes[starts].astype(np.uint64))
    order = order[
        np.argsort(prefixes[starts[order]].view(f"S{depth}")[:, 0], kind="stable")
    ]
    sorted_prefixes = prefixes[starts[order]]
    mismatches = np.ones((len(order) - 1, depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[:, :depth])
    return order, mismatches.argmax(axis=1)


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return, in suffix order, the length of each suffix's longest prefix that occurs earlier."""
    left_lcp = _lcp_with_previous_smaller(positions, lcp)
    right_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[::-1])[::-1]
    return np.maximum(left_lcp, right_lcp)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each entry's LCP with the nearest smaller position on its left, or 0 if none exists.

    The search is vectorized with pointer jumping: an entry that points at a larger position adopts
    that entry's pointer and tracks the minimum LCP along the path.
    """
    positions = np.append(-1, positions)
    min_lcp = np.append([0, 0], lcp)
    pointers = np.arange(-1, len(positions) - 1)
    active = 1 + np.flatnonzero(positions[:-1] >= positions[1:])
    while len(active):
        targets = pointers[active]
        min_lcp[active] = new_lcp = np.minimum(min_lcp[active], min_lcp[targets])
        pointers[active] = new_targets = pointers[targets]
        active = active[(positions[new_targets] >= positions[active]) & (new_lcp > 0)]
    return min_lcp[1:]


def _has_earlier_occurrence(shard: pa.Table, tokens: Tokens, length: int) -> np.ndarray:
    rows, starts = tokens.windows(length)
    keys = np.column_stack([shard[name].to_numpy() for name in DOCUMENT_KEY])
    doc_ranks = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
    base_offsets = (doc_ranks << 32) + shard["start"].to_numpy() - tokens.bounds[:-1]
    order, lcp = suffix_array(tokens.texts.data, starts, length)
    lpf = np.empty(len(order), np.int64)
    lpf[order] = longest_previous_factors((base_offsets[rows] + starts)[order], lcp)
    return lpf >= length
