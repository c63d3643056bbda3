from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakesteward.llm import jobs, token_ids
from lakesteward.llm.packing import (
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from lakesteward.llm.token_ids import Encoder, resolve_tokenizer_path
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.support import sample_dir


def reference_token_ids(texts, vocabulary=jobs.VOCABULARY):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def reference_chunks(rows, capacity):
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids_with_eos = np.array([*ids, 2], "<u4")
        for start in range(0, len(ids_with_eos), capacity):
            yield doc_id, start, len(ids_with_eos), ids_with_eos[
                start : start + capacity
            ].tobytes()


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("vocabulary", [jobs.VOCABULARY, "byte_bpe_50k.json"])
@pytest.mark.parametrize("remembered", [10**6, 5])
def test_encoder_matches_reference_tokenizer(monkeypatch, vocabulary, remembered):
    monkeypatch.setattr(token_ids, "REMEMBERED_WORDS", remembered)
    rng = Random(0)
    parts = [*" \t\n\x0b\x1c\x85 ́\0aeÉßªΣİ語1.$\\_'😀", "'s", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(parts, k=25)) for _ in range(300))]
    texts += [
        " ".join(chr(code_point) + part for part in parts)
        for code_point in range(32, 256)
    ]
    encoder = Encoder(resolve_tokenizer_path(vocabulary))
    batches = (
        pa.array(batch, pa.string()) for batch in (texts[:2], texts[2:90], texts[90:])
    )
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for batch in batches
        for ids in encoder.encode(batch)
    ]
    assert actual == reference_token_ids(texts, vocabulary)


def test_best_fit_emits_fullest_window_when_chunk_does_not_fit():
    chunks = [Piece(0, 0, length, length, b"") for length in (5, 7, 2, 6, 4, 3)]
    windows = pack_best_fit(chunks, capacity=10, open_windows=2)
    assert [
        ([chunk.length for chunk in window.pieces], window.is_leftover)
        for window in windows
    ] == [
        ([7, 2], False),
        ([6, 4], False),
        ([5, 3], True),
    ]


def test_each_token_is_in_exactly_one_chunk(spark):
    rows = corpora.generate_corpus_with_duplicates(seed=2)
    docs = corpora.with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(
        docs, resolve_tokenizer_path(jobs.VOCABULARY), capacity=600, open_windows=4
    )
    chunks = packed_df.collect()
    actual = to_multiset(chunks, "doc_id", "start", "doc_tokens", "token_ids")
    assert actual == Counter(reference_chunks(rows, 600))
    assert max(sequence_lengths(chunks)) == 600


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [(1, 1, 1, b"bbbb"), (1, 0, 1, b"aaaa"), (2, 0, 3, b"c" * 12)]
    chunks_df = documents(
        spark, rows, "sequence_id long, offset long, length long, token_ids binary"
    )
    assert sorted(
        map(tuple, assemble_sequences(chunks_df, capacity=5, pad_id=7).collect())
    ) == [
        (1, [1, 1], b"aaaabbbb"),
        (2, [3], b"c" * 12 + b"\7\0\0\0" * 2),
    ]


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(jobs.VOCABULARY)
        ).count()
        == 0
    )


def test_job_packs_with_under_one_percent_padding(spark):
    data_dir = sample_dir("sf0.01")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    chunks = jobs.packed_sequences(spark, data_dir).collect()
    assert to_multiset(chunks, "doc_id", "start", "doc_tokens", "ids_crc32") == Counter(
        (*metadata, crc32(ids)) for *metadata, ids in reference_chunks(rows, 4096)
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 4096
    assert sum(lengths) > 0.99 * 4096 * len(lengths)
