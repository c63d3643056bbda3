"""Encode texts as token ids, packed into bytes as little-endian unsigned 32-bit integers."""

import os
import re
import string
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lakesteward.llm.texts import Texts, slice_bounds

ID_TYPE = np.dtype("<u4")

# Word cache limit, at about 35 bytes per entry. Once full, new words are re-encoded in every slice.
REMEMBERED_WORDS = 3_000_000

_SLICE_BYTES = 1 << 23

# Most words are Latin-1 letters, optionally followed by punctuation other than an apostrophe.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{re.escape(_PUNCTUATION)}]*)")
_PROBE = f"It's  One\n\ntwo,\t3 4 . . the end... \r\n{_LETTERS}{_PUNCTUATION}"


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def get_worker_encoder(path: str, job: str) -> "Encoder":
    """Return the cached encoder shared by a job's tasks within a worker process."""
    return Encoder(path)


class Encoder:
    """Encodes text without special tokens, truncation or padding.

    A tokenizer that drops whitespace gives a word the same ids regardless of context. In that case
    each distinct word is encoded once and cached, and plain words go directly to the tokenizer's
    model. This is several times faster, and is enabled only if it matches full-text encoding on a
    probe string.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = {
            ord(char): self._spelled(char) for char in _LETTERS + _PUNCTUATION
        }
        self._by_word = self._whole(_PROBE) == b"".join(map(self._word, _PROBE.split()))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the packed token ids of each text, treating nulls as empty strings."""
        for batch_slice in slice_bounds(texts, _SLICE_BYTES):
            batch = texts[batch_slice].cast(pa.large_string()).fill_null("")
            yield from (
                self._looked_up(batch)
                if self._by_word
                else map(self._whole, batch.tolist())
            )

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, ID_TYPE).tobytes()

    def _spelled(self, char: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(char) if normalizer is not None else char
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

    def _word(self, word: str) -> bytes:
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return self._whole(word)
        parts = (part.translate(self._spelling) for part in match.groups() if part)
        ids = [token.id for part in parts for token in self._model.tokenize(part)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _looked_up(self, texts: pa.Array) -> Texts:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(word_lists.flatten())
        ids = Texts.of(self._ids_of(words.dictionary).take(words.indices))
        return Texts(ids.data, ids.bounds[word_lists.offsets.to_numpy()])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Look up each word's token ids, encoding cache misses. The words must be distinct."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, pa.array(map(self._word, misses.tolist()), self._ids.type)]
        )
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices)
