"""A catalog schema in which jobs store their tables, views and functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from lakesteward.functions.names import quote_identifier, quote_string_literal
from lakesteward.sources.files import Location
from lakesteward.sources.scratch import new_scratch_folder, new_scratch_schema


class Workspace:
    """A schema, created if it doesn't exist, with one folder per table under its location.

    ``schema`` may be qualified with a catalog. If ``location`` is omitted, the catalog chooses one.
    """

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark = spark
        self.schema = quote_identifier(*schema.split("."))
        # The catalog would resolve a relative path against its own warehouse directory.
        location = location and Location(spark, location).absolute().uri
        location_clause = (
            f"LOCATION {quote_string_literal(location)}" if location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} {location_clause}")
        self.location = Location(
            spark, location or spark.catalog.getDatabase(self.schema).locationUri
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create an empty scratch workspace in the shared folder, for jobs that aren't given one."""
        return cls(spark, new_scratch_schema(), new_scratch_folder(spark))

    def qualified(self, name: str) -> str:
        """Return the quoted, qualified name of an object in this workspace."""
        return f"{self.schema}.{quote_identifier(name)}"

    def folder(self, name: str) -> Location:
        """Return a table's folder, rejecting names that resolve to the workspace root or outside it."""
        if not name.strip(".") or "/" in name:
            raise ValueError(f"Not a table name: {name!r}")
        return self.location / name

    def table(self, name: str) -> DataFrame:
        """Read a table or view by name."""
        return self.find(name) or self.spark.table(self.qualified(name))

    def has(self, name: str) -> bool:
        """Return True if the table or view exists in the catalog."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def find(self, name: str) -> DataFrame | None:
        """Read a table, falling back to its files if the catalog entry is gone; None if not found."""
        if self.has(name):
            return self.spark.table(self.qualified(name))
        folder = self.folder(name)
        return (
            self.spark.read.parquet(folder.uri)
            if (folder / "_SUCCESS").exists()
            else None
        )

    def save(
        self,
        name: str,
        df: DataFrame,
        comment: str | None = None,
        column_comments: Mapping[str, str] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame that reads from it.

        The table is written to an explicit path, so files left by an interrupted run never block
        the next run.
        """
        if column_comments:
            df = with_column_comments(df, column_comments)
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.saveAsTable(
            self.qualified(name),
            format="parquet",
            mode="overwrite",
            partitionBy=list(partition_by) or None,
            path=self.folder(name).uri,
            partitionOverwriteMode="static",
        )
        if comment:
            self.set_comment(name, comment)
        return self.table(name)

    def define_view(self, name: str, query: str, comment: str) -> DataFrame:
        """Create or replace a view with the given comment and return it as a DataFrame."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {quote_string_literal(comment)} AS {query}"
        )
        return self.table(name)

    def comment(self, name: str) -> str | None:
        """Return the comment on a table or view."""
        return self.spark.catalog.getTable(self.qualified(name)).description

    def set_comment(self, name: str, comment: str) -> None:
        """Set or replace a table's comment."""
        self.spark.sql(
            f"COMMENT ON TABLE {self.qualified(name)} IS {quote_string_literal(comment)}"
        )

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties."""
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()
        )

    def set_property(self, name: str, key: str, value: str) -> None:
        """Set a table property."""
        self.spark.sql(
            f"ALTER TABLE {self.qualified(name)} "
            f"SET TBLPROPERTIES ({quote_string_literal(key)} = {quote_string_literal(value)})"
        )


def with_column_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach comments as column metadata, skipping columns that aren't in the DataFrame."""
    for name in comments.keys() & set(df.columns):
        df = df.withMetadata(name, {"comment": comments[name]})
    return df
