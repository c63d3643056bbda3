"""Merge-on-read upserts: batches are appended, so write cost scales with the size of the change."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from lakesteward.operators.combine import union_all
from lakesteward.sources.files import Location

MAX_SEGMENTS = 16


@dataclass(frozen=True, eq=False)
class ChangeLog:
    """A keyed merge-on-read table for scattered updates that would otherwise need a full rewrite.

    ``fold`` merges rows to one per key. It must be commutative, associative and idempotent (e.g.
    min, max or latest record), so replaying a batch has no effect. A segment is visible only after
    its commit marker is written, so interrupted writes are never read. Concurrent writers aren't
    supported. Segments replaced by compaction are no longer read, but aren't deleted.
    """

    folder: Location
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        segments = self._live_segments()
        return (
            self.fold(self._scan(segments))
            if len(segments) > 1
            else self._scan(segments)
        )

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every write."""
        return len((self.folder / "complete").names())

    def upsert(self, changes: DataFrame) -> None:
        """Append the changes, merged to one row per key. Missing columns are filled with null."""
        self._write(changes, replaced=[])
        segments = self._live_segments()
        if len(segments) > MAX_SEGMENTS:
            # Compact from the first segment that is at most twice the total size of the later ones.
            # If there is none, compact the last two.
            sizes = [(self.folder / "segments" / name).size() for name in segments]
            start_indices = (
                i for i, size in enumerate(sizes) if size <= 2 * sum(sizes[i + 1 :])
            )
            replaced = segments[next(start_indices, -2) :]
            self._write(self._scan(replaced), replaced)

    def _write(self, rows: DataFrame, replaced: list[str]) -> None:
        """Write and commit a segment named ``<version>_<earliest version it contains>_<uuid>``."""
        version = f"{self.version():012d}"
        name = f"{version}_{replaced[0].split('_')[1] if replaced else version}_{uuid4().hex}"
        empty_df = self._scan([])
        merged_df = self.fold(union_all([empty_df, rows])).to(empty_df.schema)
        merged_df.write.parquet((self.folder / "segments" / name).uri)
        (self.folder / "complete" / name).write_text("")

    def _live_segments(self) -> list[str]:
        live = []
        for name in (self.folder / "complete").names():
            live = [
                *(segment for segment in live if segment < name.split("_")[1]),
                name,
            ]
        return live

    def _scan(self, segments: list[str]) -> DataFrame:
        paths = ((self.folder / "segments" / name).uri for name in segments)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)
