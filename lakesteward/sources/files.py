"""Directory listings, marker files and basic I/O through the Hadoop FileSystem API."""

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Location:
    """A path on local disk, HDFS or an object store."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def absolute(self) -> "Location":
        """Return this location with a fully qualified URI."""
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return (
            self.exists() and self.file_system.getFileStatus(self.hadoop_path).isFile()
        )

    def is_empty(self) -> bool:
        """Return whether the directory is missing or empty, without a full listing."""
        return not (
            self.exists()
            and self.file_system.listStatusIterator(self.hadoop_path).hasNext()
        )

    def names(self) -> list[str]:
        """List the sorted names of the directory's direct children; empty if it doesn't exist."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def make_private(self) -> None:
        """Set owner-only permissions (700) on file systems that support permissions."""
        owner_only = self.spark._jvm.org.apache.hadoop.fs.permission.FsPermission("700")
        self.file_system.setPermission(self.hadoop_path, owner_only)

    def read_parquet(self, schema: StructType | str) -> DataFrame:
        """Read Parquet data from this path, or return an empty DataFrame if it doesn't exist."""
        return self.spark.read.schema(schema).parquet(
            *([self.uri] if self.exists() else [])
        )

    def parquet_row_count(self) -> int:
        """Return the row count of a single Parquet file from its footer."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        conf = self.file_system.getConf()
        input_file = parquet.util.HadoopInputFile.fromPath(self.hadoop_path, conf)
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getRecordCount()

    def read_text(self) -> str:
        """Read a small text file."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, creating parent directories if needed."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, creating parent directories if needed."""
        stream = self.file_system.create(self.hadoop_path)
        try:
            stream.write(content)
        finally:
            stream.close()

    @cached_property
    def hadoop_path(self):
        """The Hadoop ``Path`` for this location."""
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` for this location."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
