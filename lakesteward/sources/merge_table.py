"""Resumable upserts into a partitioned Parquet table, safe to retry after any interruption."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, pmod

from lakesteward.sources.files import Location

PARTITION = "part"

# Target rows per id range, which is also how many rows are rewritten to merge one late row. Range
# numbers wrap around, so the partition count stays bounded no matter how large the ids get.
ROWS_PER_RANGE = 2**21
MAX_ID_PARTITIONS = 2**18

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def upsert_by(key: str) -> MergeFunction:
    """Return a merge function that inserts new rows and replaces existing rows by key."""
    return lambda existing, changes: existing.join(
        changes, key, "left_anti"
    ).unionByName(changes)


@dataclass(frozen=True, eq=False)
class MergeTable:
    """A table under ``<folder>/rows`` whose merges rewrite only the affected partitions.

    Parquet has no MERGE, and partition overwrites aren't atomic. A merge therefore writes its
    result to ``<folder>/staged`` before copying it into the table, and the next read or merge
    completes an interrupted copy. Concurrent writers are not supported, and the ``partition``
    expression must not change over the life of the table.
    """

    folder: Location
    schema: str
    partition: Column

    @classmethod
    def by_id_range(
        cls, folder: Location, schema: str, key: str, sample_df: DataFrame
    ) -> "MergeTable":
        """Return a table partitioned by id range, suited to changes that cluster by id.

        A new table sizes its ranges from the id density of ``sample_df``, regardless of its size.
        """
        range_size_file = folder / "ids_per_range"
        if _is_new(folder):
            row_count, min_id, max_id = sample_df.agg(
                count(key), F.min(key), F.max(key)
            ).first()
            ids_per_row = max(1, (max_id - min_id + 1) // row_count) if row_count else 1
            range_size_file.write_text(str(min(ids_per_row * ROWS_PER_RANGE, 2**62)))
        id_range = call_function("div", col(key), lit(int(range_size_file.read_text())))
        return cls(folder, schema, pmod(id_range, lit(MAX_ID_PARTITIONS)))

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or only the given partitions, after completing any interrupted merge."""
        self._finish_staged()
        if self.is_new():
            return self.folder.spark.read.schema(self.schema).parquet()
        predicate = (
            lit(True) if partitions is None else col(PARTITION).isin(list(partitions))
        )
        return self._scan("rows").filter(predicate).drop(PARTITION)

    def is_new(self) -> bool:
        """Return True if no merge has been committed yet."""
        return _is_new(self.folder)

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        return self._partitions_in("rows")

    def merge(
        self,
        changes: DataFrame,
        merge_fn: MergeFunction,
        change_id: str | None = None,
        scope: Callable[[DataFrame], Sequence[str]] | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(their existing rows, changes)``.

        An already applied ``change_id`` is skipped, so even a ``merge_fn`` that sums counts takes
        effect exactly once. The affected partitions default to those of ``changes``; pass
        ``scope`` to derive a different set. ``merge_fn`` must not output rows for any other
        existing partition. Finding the affected partitions takes a second scan of ``changes``.
        """
        self._finish_staged()
        change_id = change_id or uuid4().hex
        if self._marker(change_id).exists():
            return
        if self.is_new():
            self._write(self._laid_out(merge_fn(self.read(), changes)), "rows")
            self._marker(change_id).write_text("")
            return
        affected = list((scope or self._partitions_of)(changes))
        self._write(self._laid_out(merge_fn(self.read(affected), changes)), "staged")
        self._receipt.write_text(
            json.dumps({"change_id": change_id, "affected": affected})
        )
        self._finish_staged()

    def _finish_staged(self) -> None:
        """Commit a fully staged merge to the table, unless it has already been applied."""
        try:
            manifest = (
                json.loads(self._receipt.read_text())
                if self._receipt.exists()
                else None
            )
        except json.JSONDecodeError:
            # The run was interrupted while writing the manifest, so the copy never started.
            manifest = None
        if manifest is None or self._marker(manifest["change_id"]).exists():
            return
        staged = self._scan("staged")
        self._write(staged, "rows", overwrite="dynamic")
        for empty_partition in set(manifest["affected"]) - set(
            self._partitions_in("staged")
        ):
            partition_folder = self.folder / "rows" / f"{PARTITION}={empty_partition}"
            staged.drop(PARTITION).limit(0).write.parquet(
                partition_folder.uri, mode="overwrite"
            )
        self._marker(manifest["change_id"]).write_text("")

    @property
    def _receipt(self) -> Location:
        return self.folder / "staged" / "_receipt.json"

    def _marker(self, change_id: str) -> Location:
        return self.folder / "applied" / change_id

    def _partitions_of(self, changes: DataFrame) -> list[str]:
        values = changes.select(self.partition.cast("string")).distinct()
        return [value for (value,) in values.collect()]

    def _partitions_in(self, subfolder: str) -> list[str]:
        prefix = f"{PARTITION}="
        names = (self.folder / subfolder).names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it so that output files are evenly sized."""
        with_partition = rows.withColumn(PARTITION, self.partition.cast("string"))
        return with_partition.hint("rebalance", PARTITION)

    def _scan(self, subfolder: str) -> DataFrame:
        reader = self.folder.spark.read.schema(f"{self.schema}, {PARTITION} string")
        return reader.parquet((self.folder / subfolder).uri)

    def _write(
        self, rows: DataFrame, subfolder: str, overwrite: str = "static"
    ) -> None:
        writer = rows.write.option("partitionOverwriteMode", overwrite)
        writer.parquet(
            (self.folder / subfolder).uri, mode="overwrite", partitionBy=PARTITION
        )


def _is_new(folder: Location) -> bool:
    return (folder / "applied").is_empty()
