"""Pack tokenized documents into training sequences using bounded-space best-fit bin packing.

Each partition is packed in a streaming pass with a fixed number of open windows (bins), which
avoids shuffling tokens and keeps task memory independent of input size. Only the windows still open
at the end of a partition are shuffled, to be merged across small groups of partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from operator import attrgetter
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    rpad,
    shiftright,
    sort_array,
    struct,
    when,
)

from lakesteward.llm.tasks import (
    map_groups,
    map_partitions,
    materialize_and_clean_shuffle,
)
from lakesteward.llm.token_ids import ID_TYPE, get_worker_encoder

PARTITIONS_PER_MERGE = 4

_SERIAL_BITS = 36
_WINDOWS_PER_BATCH = 128
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary,"
    " sequence_id long, offset long, is_leftover boolean"
)


class Piece(NamedTuple):
    """A contiguous chunk of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


@dataclass
class Window:
    """A training sequence being packed; ``room`` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    eos_id: int = 2,
    open_windows: int = 64,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its position in a sequence.

    ``eos_id`` is appended to every document, so a null or empty text yields only that token. Only
    documents longer than ``capacity`` are split, into full sequences plus a remainder. Every input
    row is packed, including duplicates and rows with a null id; ``doc_id`` is the only input column
    retained. The tokenizer file must be readable from every executor.

    The output columns are ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``token_ids``
    (little-endian 32-bit), ``sequence_id`` (unique, with gaps) and ``offset`` (contiguous from 0).
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError(
            "At least one window must be open, with room for at least one token"
        )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    pack_fn = partial(
        _pack_partition, tokenizer_path, uuid4().hex, eos_bytes, capacity, open_windows
    )
    texts = docs.select(col("doc_id").cast("long"), make_valid_utf8("text"))
    packed = materialize_and_clean_shuffle(
        map_partitions(texts, pack_fn, _PIECE_SCHEMA)
    )

    merge_group = floor(shiftright("sequence_id", _SERIAL_BITS) / PARTITIONS_PER_MERGE)
    leftovers = packed.filter("is_leftover").withColumn("merge", merge_group)
    repacked = map_groups(
        leftovers, ["merge"], partial(_repack_leftovers, capacity), _PIECE_SCHEMA
    )
    return packed.filter("NOT is_leftover").unionByName(repacked).drop("is_leftover")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Aggregate pieces into one row per sequence, with ``piece_lengths`` and ``token_ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "token_ids")))
    length = F.sum("length")
    token_ids = aggregate(
        sorted_pieces.token_ids, lit(b""), lambda acc, x: concat(acc, x)
    )
    padded_length = when(bit_count(length) == 1, length).otherwise(capacity)
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        sorted_pieces["length"].alias("piece_lengths"),
        rpad(token_ids, (padded_length * ID_TYPE.itemsize).cast("int"), padding).alias(
            "token_ids"
        ),
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[Window]:
    """Assign each piece to its best-fit window, evicting the fullest when a new one needs a slot."""
    remaining_capacity = attrgetter("room")
    windows: list[Window] = []
    for piece in pieces:
        best_fit_idx = bisect_left(windows, piece.length, key=remaining_capacity)
        if best_fit_idx < len(windows):
            window = windows.pop(best_fit_idx)
        else:
            if len(windows) == open_windows:
                yield windows.pop(0)
            window = Window(capacity)
        window.pieces.append(piece)
        window.room -= piece.length
        if window.room:
            insort(windows, window, key=remaining_capacity)
        else:
            yield window
    for window in windows:
        window.is_leftover = True
        yield window


def _pack_partition(
    path: str, job: str, end: bytes, capacity: int, open_windows: int, batches: Iterator
) -> Iterator[list]:
    def iter_pieces() -> Iterator[Piece]:
        for batch in batches:
            for doc_id, token_ids in zip(
                batch[0].tolist(), get_worker_encoder(path, job).encode(batch[1])
            ):
                yield from _split_document(doc_id, token_ids + end, capacity)

    first_sequence_id = TaskContext.get().partitionId() << _SERIAL_BITS
    indexed_windows = enumerate(
        pack_best_fit(iter_pieces(), capacity, open_windows), first_sequence_id
    )
    while window_batch := list(islice(indexed_windows, _WINDOWS_PER_BATCH)):
        yield _columns(window_batch)


def _split_document(
    doc_id: int | None, token_ids: bytes, capacity: int
) -> Iterator[Piece]:
    bytes_per_token = ID_TYPE.itemsize
    token_count = len(token_ids) // bytes_per_token
    for start in range(0, token_count, capacity):
        chunk = token_ids[
            bytes_per_token * start : bytes_per_token * (start + capacity)
        ]
        yield Piece(doc_id, start, len(chunk) // bytes_per_token, token_count, chunk)


def _repack_leftovers(capacity: int, leftovers: pa.Table) -> list:
    """Repack pieces longest first, with sequence ids from the unused half of a partition's range."""
    sorted_leftovers = leftovers.sort_by(
        [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
    )
    pieces = map(Piece, *(sorted_leftovers[name].to_pylist() for name in Piece._fields))
    partition_id = leftovers["merge"][0].as_py() * PARTITIONS_PER_MERGE
    first_sequence_id = (2 * partition_id + 1) << (_SERIAL_BITS - 1)
    return _columns(
        enumerate(pack_best_fit(pieces, capacity, len(leftovers)), first_sequence_id)
    )


def _columns(windows: Iterable[tuple[int, Window]]) -> list:
    rows = []
    for sequence_id, window in windows:
        offset = 0
        for piece in window.pieces:
            rows.append((*piece, sequence_id, offset, window.is_leftover))
            offset += piece.length
    return list(zip(*rows))
