"""Batch and streaming readers for input tables in a directory or a catalog schema."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakesteward.functions.names import quote_identifier
from lakesteward.sources.files import Location
from lakesteward.sources.schemas import DECLARED_SCHEMAS

# Split larger backlogs into micro-batches so an interruption loses at most one batch of work.
BYTES_PER_BATCH = 2**40

SCHEMA_PREFIX = "schema:"


class TableSource(Protocol):
    """Interface for reading tables by name from a dataset, workspace or warehouse."""

    def table(self, name: str) -> DataFrame:
        """Return the table with the given name."""


@dataclass(frozen=True)
class Dataset:
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a directory.

    If ``folder`` has the form ``schema:<catalog>.<schema>``, tables are read from that schema.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or with its source schema if none is declared."""
        if name not in DECLARED_SCHEMAS:
            return self.raw(name)
        if self._is_schema:
            return self.raw(name).to(StructType.fromDDL(DECLARED_SCHEMAS[name]))
        return self.spark.read.schema(DECLARED_SCHEMAS[name]).parquet(self._path(name))

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple tables in the given order."""
        return [self.table(name) for name in names]

    def raw(self, name: str) -> DataFrame:
        """Read a table with its source schema, ignoring any declared schema."""
        if self._is_schema:
            return self.spark.table(self._qualified(name))
        return self.spark.read.parquet(self._path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a table's existing and new files, using the declared schema for file sources."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        if self._is_schema:
            return reader.table(self._qualified(name))
        reader = reader.schema(DECLARED_SCHEMAS[name])
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        is_file = Location(self.spark, self._path(name)).is_file()
        return reader.parquet(self._path("{" + name + "}" if is_file else name))

    @property
    def _is_schema(self) -> bool:
        return str(self.folder).startswith(SCHEMA_PREFIX)

    def _qualified(self, name: str) -> str:
        return quote_identifier(
            *self.folder.removeprefix(SCHEMA_PREFIX).split("."), name
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, avoiding Python workers on executors."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
