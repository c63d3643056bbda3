"""Find repeated text windows by co-locating identical windows in bounded-size shards.

A window is a fixed number of consecutive tokens (bytes or words). Its *anchor*, or minimizer, is
the minimum hash of the shorter n-grams inside it (winnowing; Schleimer, Wilkerson and Aiken, 2003).
The anchor depends only on the window's content, and adjacent windows usually share it, so a text
splits into *segments* of windows with one anchor. This allows two lossless optimizations:

- A segment whose anchor occurs once in the corpus has no repeats, so it is never sent to a shard.
- Partitioning the remaining segments by anchor co-locates identical windows.

An anchor too frequent for one shard is salted across several. Each shard resolves its local
repeats, and a second pass repartitions the unresolved windows by their full content. A passage
found in a third of all documents thus reaches that pass once per shard, not once per document.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakesteward.llm.arrays import (
    distinct,
    expand_group_indices,
    hash_ngrams,
    runs,
    sliding_minima,
)
from lakesteward.llm.rows import (
    DOCUMENT_KEY,
    wrap_rows,
    document_key,
    unwrap_rows,
    utf8,
)
from lakesteward.llm.tasks import (
    map_groups,
    map_partitions,
    materialize_and_clean_shuffle,
)
from lakesteward.llm.texts import Texts, Tokens, slice_bounds
from lakesteward.sources.scratch import delete_materialized

WINDOWS_PER_SHARD = 150_000

# Only periodic text keeps one anchor for this many windows; split it so that it can span shards.
WINDOWS_PER_STRETCH = 1024

_WINDOWS_PER_BLOCK = 1 << 15
_KEY_SCHEMA = "ordinal long, variant long"


@dataclass(frozen=True)
class RepeatSearch:
    """A search for windows of ``window`` tokens that also occur earlier in the corpus.

    ``judge`` receives a shard's segments (``ordinal``, ``variant`` and byte ``start``), their
    tokens and the window length. It returns a boolean mask of the repeats in ``tokens.windows``.
    """

    tokenize: Callable[[Texts], Tokens]
    window: int
    anchor: int
    judge: Callable[[pa.Table, Tokens, int], np.ndarray]

    def __post_init__(self):
        if not 0 < self.anchor < self.window:
            raise ValueError("A window must be at least two tokens long")

    def with_spans(self, docs: DataFrame) -> DataFrame:
        """Add ``spans``: the sorted, maximal byte ranges covered by repeated windows."""
        keyed = wrap_rows(docs, **document_key(), text=utf8("text"))
        texts = keyed.drop("row")
        routes = self._routes(texts)
        segments = map_partitions(
            texts.join(_disable_broadcast(routes), DOCUMENT_KEY),
            _extract_segments,
            f"{_KEY_SCHEMA}, start int, shard int, spread boolean, content binary",
        )
        first_pass = materialize_and_clean_shuffle(self._judged(segments))
        repeats = first_pass.filter(col("content").isNull()).drop("content")
        unresolved = first_pass.filter(col("content").isNotNull())
        spans = materialize_and_clean_shuffle(
            _merge_byte_ranges(repeats.unionByName(self._second_meeting(unresolved)))
        )
        delete_materialized(routes, first_pass)
        joined = keyed.drop("text").join(
            _disable_broadcast(spans), DOCUMENT_KEY, "left"
        )
        return unwrap_rows(joined, spans=coalesce("spans", array()))

    def _routes(self, texts: DataFrame) -> DataFrame:
        """Assign a shard to each segment with a recurring anchor and group them by document."""
        schema = (
            f"{_KEY_SCHEMA}, start int, size int, anchor long, windows int, uses int"
        )
        segments = map_partitions(texts, self._list_stretches, schema)
        recurring_anchors = materialize_and_clean_shuffle(
            segments.groupBy("anchor")
            .agg(F.sum("windows").alias("load"), F.sum("uses").alias("uses"))
            .filter(col("uses") > 1)
            .drop("uses")
        )
        num_shards = _get_shard_count(
            recurring_anchors.agg(F.sum("load")).first()[0] or 0
        )
        num_salts = F.ceil(2 * col("load") / WINDOWS_PER_SHARD)
        salt = pmod(xxhash64(*DOCUMENT_KEY, "start"), num_salts)
        shard = pmod(xxhash64("anchor", salt), lit(num_shards)).cast("int")
        route = struct(
            "start", "size", shard.alias("shard"), (num_salts > 1).alias("spread")
        )
        routes = materialize_and_clean_shuffle(
            segments.join(_disable_broadcast(recurring_anchors), "anchor")
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_set(route).alias("routes"))
        )
        delete_materialized(recurring_anchors)
        return routes

    def _second_meeting(self, unresolved: DataFrame) -> DataFrame:
        """Find cross-shard repeats among the unresolved windows of salted anchors.

        Identical windows in a document are reduced to two: the first occurrence, and the second,
        which represents all later ones.
        """
        schema = f"{_KEY_SCHEMA}, start int, content binary, digest long"
        exploded = map_partitions(unresolved, self._single_windows, schema)
        first_and_rest = array(
            F.slice("starts", 1, 1), F.slice("starts", 2, F.size("starts"))
        )
        windows = materialize_and_clean_shuffle(
            exploded.groupBy(*DOCUMENT_KEY, "content", "digest")
            .agg(sort_array(collect_set("start")).alias("starts"))
            .withColumn("starts", explode(first_and_rest))
            .withColumn("start", get("starts", 0))
            .filter(col("start").isNotNull())
        )
        # A standalone window stores all its tokens, versus about four per window in a segment.
        num_shards = _get_shard_count(windows.count() * ceil(self.window / 4))
        shard = pmod(xxhash64("digest"), lit(num_shards))
        repeats = self._judged(
            windows.drop("starts").withColumns({"shard": shard, "spread": lit(False)})
        )
        return (
            repeats.join(
                _disable_broadcast(windows.drop("content")), [*DOCUMENT_KEY, "start"]
            )
            .withColumn("size", col("end") - col("start"))
            .withColumn("start", explode("starts"))
            .select(*DOCUMENT_KEY, "start", (col("start") + col("size")).alias("end"))
        )

    def _judged(self, segments: DataFrame) -> DataFrame:
        schema = f"{_KEY_SCHEMA}, start int, end int, content binary"
        return map_groups(segments, ["shard"], self._judge_shard, schema)

    def _judge_shard(self, shard: pa.Table) -> list:
        """Return byte ranges of repeated and unresolved windows; only the latter have content."""
        tokens = self.tokenize(Texts.of(shard["content"]))
        segment_ids, first_tokens = tokens.windows(self.window)
        is_repeat = self.judge(shard, tokens, self.window)
        run_starts, run_lengths = runs(segment_ids, is_repeat)
        should_emit = (
            is_repeat[run_starts] | shard["spread"].to_numpy()[segment_ids[run_starts]]
        )
        run_starts = run_starts[should_emit]
        run_lengths = run_lengths[should_emit]
        rows = segment_ids[run_starts]
        starts, ends = self._byte_ranges(tokens, first_tokens[run_starts], run_lengths)
        shift = shard["start"].to_numpy()[rows] - tokens.texts.bounds[rows]
        content = pa.array(
            tokens.texts.cut(starts, ends), pa.binary(), mask=is_repeat[run_starts]
        )
        return [*_keys(shard, rows), starts + shift, ends + shift, content]

    def _single_windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_bounds(batch["content"], 1 << 16):
                tokens = self.tokenize(Texts.of(batch["content"][chunk]))
                rows, first_tokens = tokens.windows(self.window)
                starts, ends = self._byte_ranges(tokens, first_tokens, 1)
                shift = (
                    batch["start"][chunk].to_numpy()[rows] - tokens.texts.bounds[rows]
                )
                content = tokens.texts.cut(starts, ends)
                digests = tokens.grams(self.window)[1]
                yield [
                    *_keys(batch[chunk], rows),
                    starts + shift,
                    content,
                    digests.view(np.int64),
                ]

    def _list_stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for chunk in slice_bounds(batch["text"]):
                tokens = self.tokenize(Texts.of(batch["text"][chunk]))
                if tokens.counts.max() >= self.window:
                    rows, *columns = self._stretches(tokens)
                    yield [*_keys(batch[chunk], rows), *columns]

    def _stretches(self, tokens: Tokens) -> list[np.ndarray]:
        """Return each segment's row, byte start and size, anchor, window count and anchor count."""
        changes, anchors, ties = map(
            np.concatenate, zip(*self._anchor_events(tokens.hashes))
        )
        stops = np.maximum(tokens.bounds[1:] - self.window + 1, tokens.bounds[:-1])
        boundaries = distinct(np.concatenate([changes, tokens.bounds, stops]))
        text_ids = np.searchsorted(tokens.bounds, boundaries[:-1], "right") - 1
        run_lengths = np.where(
            boundaries[:-1] < stops[text_ids], np.diff(boundaries), 0
        )
        run_ids, chunk_ids = expand_group_indices(
            -(-run_lengths // WINDOWS_PER_STRETCH)
        )
        first_tokens = boundaries[run_ids] + chunk_ids * WINDOWS_PER_STRETCH
        num_windows = np.minimum(
            boundaries[run_ids + 1] - first_tokens, WINDOWS_PER_STRETCH
        )
        starts, ends = self._byte_ranges(tokens, first_tokens, num_windows)
        return [
            text_ids[run_ids],
            starts - tokens.texts.bounds[text_ids[run_ids]],
            ends - starts,
            anchors[np.searchsorted(changes, first_tokens, "right") - 1].view(np.int64),
            num_windows,
            1 + np.diff(np.searchsorted(ties, boundaries))[run_ids],
        ]

    def _anchor_events(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per block, the windows where the anchor changes, their anchors, and the ties.

        A tie is a window whose last n-gram is another occurrence of its unchanged anchor. Two
        windows in one segment can be identical only if a tie lies between them.
        """
        ngrams_per_window = self.window - self.anchor + 1
        for offset in range(0, len(hashes) - self.window + 1, _WINDOWS_PER_BLOCK):
            ngrams = hash_ngrams(
                hashes[offset : offset + _WINDOWS_PER_BLOCK + self.window], self.anchor
            )
            anchors = sliding_minima(ngrams, ngrams_per_window)
            is_new = np.append(offset == 0, anchors[1:] != anchors[:-1])
            changes = np.flatnonzero(is_new)
            ties = np.flatnonzero(
                (ngrams[ngrams_per_window - 1 :] == anchors) & ~is_new
            )
            yield offset + changes, anchors[changes], offset + ties

    def _byte_ranges(
        self, tokens: Tokens, first_tokens: np.ndarray, num_windows: np.ndarray | int
    ):
        return (
            tokens.starts[first_tokens],
            tokens.ends[first_tokens + num_windows + self.window - 2],
        )


def split_around_spans(texts: Texts, spans: pa.Array) -> Iterator[list[bytes]]:
    """Yield the parts of each text before, between and after its spans."""
    for text, text_spans in zip(texts, spans.to_pylist()):
        starts = [0, *(span["end"] for span in text_spans)]
        ends = [*(span["start"] for span in text_spans), len(text)]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join: the table grows with the corpus and is far larger than its files."""
    return df.hint("merge")


def _get_shard_count(num_windows: int) -> int:
    return max(1, ceil(num_windows / WINDOWS_PER_SHARD))


def _keys(table: pa.Table | pa.RecordBatch, rows: np.ndarray) -> list[np.ndarray]:
    return [table[name].to_numpy()[rows] for name in DOCUMENT_KEY]


def _extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Yield routed segments with their content, deduplicating documents within each batch."""
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in DOCUMENT_KEY])
        is_first = np.zeros(len(keys), bool)
        is_first[np.unique(keys, axis=0, return_index=True)[1]] = True
        for chunk in slice_bounds(batch["text"]):
            docs = batch[chunk].filter(is_first[chunk])
            texts = Texts.of(docs["text"])
            rows = pc.list_parent_indices(docs["routes"]).to_numpy()
            start, size, shard, is_salted = docs["routes"].flatten().flatten()
            starts = texts.bounds[rows] + start.to_numpy()
            content = texts.cut(starts, starts + size.to_numpy())
            yield [*_keys(docs, rows), start, shard, is_salted, content]


def _merge_byte_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent byte ranges into a sorted list of spans."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
    return (
        ranges.withColumn("opening", span_start)
        .withColumn("start", F.max("opening").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(F.max("end").alias("end"))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
