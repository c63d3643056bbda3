"""A batch of texts stored in one UTF-8 buffer for vectorized tokenization and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakesteward.llm.arrays import (
    GOLDEN_RATIO_64,
    expand_group_indices,
    hash_ngrams,
    is_run_start,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sized so that the arrays built from one slice roughly fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Byte-to-class lookup tables. A token is a run of bytes of one class; class 0 is the delimiter.
_BYTES = [bytes([value]) for value in range(256)]
_NOT_SPACE = bytes(not byte.isspace() for byte in _BYTES)
_LETTER = bytes(byte.isalnum() or not byte.isascii() for byte in _BYTES)
_LETTER_OR_SYMBOL = bytes(map(sum, zip(_NOT_SPACE, _LETTER)))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a column at row boundaries into slices of about ``target_bytes`` bytes."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        is_run_start((np.cumsum(lengths) - lengths) // target_bytes)
    )
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(texts)]))


@dataclass(frozen=True)
class Texts:
    """Texts in a contiguous buffer; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def count(self, byte_set: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to ``byte_set``."""
        return np.array(
            [len(text) - len(text.translate(None, byte_set)) for text in self], np.int64
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Extract the given byte ranges from the buffer."""
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def single_bytes(self) -> "Tokens":
        """Tokenize into individual bytes."""
        offsets = np.arange(len(self.data) + 1)
        return _ByteTokens(self, offsets[:-1], offsets[1:], self.bounds)

    def words(self) -> "Tokens":
        """Tokenize on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
        return self._runs(_NOT_SPACE)

    def terms(self) -> "Tokens":
        """Tokenize into alphanumeric runs, treating all non-ASCII bytes as letters."""
        return self._runs(_LETTER)

    def terms_and_symbols(self) -> "Tokens":
        """Tokenize into terms and the runs of punctuation and symbols between them."""
        return self._runs(_LETTER_OR_SYMBOL)

    def _runs(self, class_table: bytes) -> "Tokens":
        byte_classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.append(is_run_start(byte_classes), True)
        is_boundary[self.bounds] = True
        offsets = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[offsets[:-1]])
        starts = offsets[token_runs]
        return Tokens(
            self, starts, offsets[token_runs + 1], np.searchsorted(starts, self.bounds)
        )


@dataclass(frozen=True)
class Tokens:
    """Token byte ranges for a batch; text ``i`` contains tokens ``bounds[i]:bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token, stable across batches."""
        return self.prefix_hashes(len(self.texts.data))

    def prefix_hashes(self, max_bytes: int) -> np.ndarray:
        """Compute a 64-bit hash of each token's first ``max_bytes`` bytes, in 8-byte chunks."""
        padded = self.texts.data + bytes(8)
        chunks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        lengths = np.minimum(self.ends - self.starts, max_bytes)
        hashes = mix64(chunks[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_tokens = np.flatnonzero(lengths > 8)
        group_indices, positions = expand_group_indices((lengths[long_tokens] - 1) // 8)
        token_indices = long_tokens[group_indices]
        offsets = 8 * (positions + 1)
        tail = chunks[self.starts[token_indices] + offsets]
        tail &= _LOW_BYTES[np.minimum(lengths[token_indices] - offsets, 8)]
        np.add.at(
            hashes,
            token_indices,
            mix64(tail + GOLDEN_RATIO_64 * offsets.astype(np.uint64)),
        )
        return hashes + lengths.astype(np.uint64)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the tokens. The ids are collision-free but local to this batch."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.data)]
        tokens_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return pc.dictionary_encode(tokens_and_gaps[::2]).indices.to_numpy()

    def first_uses(self) -> "Tokens":
        """Deduplicate the tokens within each text, keeping the first occurrence."""
        keys = self.hashes + GOLDEN_RATIO_64 * self.owners.view(np.uint64)
        order = np.argsort(keys)
        indices = np.sort(
            np.minimum.reduceat(order, np.flatnonzero(is_run_start(keys[order])))
        )
        bounds = np.searchsorted(indices, self.bounds)
        return Tokens(self.texts, self.starts[indices], self.ends[indices], bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start token of each ``length``-token window within a text."""
        text_indices, positions = expand_group_indices(
            np.maximum(self.counts - length + 1, 0)
        )
        return text_indices, self.bounds[text_indices] + positions

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each n-gram of ``length`` tokens within a text."""
        text_indices, window_starts = self.windows(length)
        return text_indices, hash_ngrams(self.hashes, length)[window_starts]


class _ByteTokens(Tokens):
    @cached_property
    def hashes(self) -> np.ndarray:
        return np.frombuffer(self.texts.data, np.uint8)
