"""Write data lake tables in open formats and register them in the catalog."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakesteward.sources.specs import TableSpec
from lakesteward.sources.workspace import Workspace, with_column_comments

logger = logging.getLogger(__name__)

FALLBACK_FORMAT = "parquet"

# Formats not bundled with Spark, mapped to the class used to detect each connector.
CONNECTOR_CLASSES = {
    "delta": "org/apache/spark/sql/delta/sources/DeltaDataSource.class",
    "iceberg": "org/apache/iceberg/spark/source/IcebergSource.class",
}


def resolve_format(spark: SparkSession, requested: str) -> str:
    """Return the requested format, falling back to Parquet if its connector isn't installed."""
    connector_class = CONNECTOR_CLASSES.get(requested)
    class_loader = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    if connector_class is None or class_loader.getResource(connector_class) is not None:
        return requested
    logger.warning(
        "No %s connector is installed; writing %s instead", requested, FALLBACK_FORMAT
    )
    return FALLBACK_FORMAT


def publish_table(
    workspace: Workspace, spec: TableSpec, df: DataFrame, data_format: str
) -> DataFrame:
    """Create or replace a lake table with its comments and read it back from the catalog."""
    data_format = resolve_format(workspace.spark, data_format)
    path = workspace.folder(spec.name).uri
    commented_df = with_column_comments(df, spec.column_comments)
    if data_format == "iceberg":
        # Iceberg writes through its catalog, so the write also registers the table.
        (
            commented_df.writeTo(workspace.qualified(spec.name))
            .using(data_format)
            .tableProperty("format-version", "2")
            .tableProperty("location", path)
            .tableProperty("comment", spec.comment)
            .createOrReplace()
        )
        return workspace.table(spec.name)
    commented_df.write.save(path, data_format, mode="overwrite", overwriteSchema=True)
    # Delta stores the schema and comments in its transaction log and rejects an explicit schema.
    schema = None if data_format == "delta" else commented_df.schema
    return register_external_table(
        workspace, spec.name, path, data_format, schema, spec.comment
    )


def register_external_table(
    workspace: Workspace,
    name: str,
    path: str,
    data_format: str = FALLBACK_FORMAT,
    schema: StructType | None = None,
    comment: str | None = None,
) -> DataFrame:
    """Register existing files in place as an external table. Dropping the table keeps the files."""
    spark = workspace.spark
    qualified_name = workspace.qualified(name)
    if workspace.has(name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and isn't an external table")
        spark.sql(f"DROP TABLE {qualified_name}")
    return spark.catalog.createTable(qualified_name, path, data_format, schema, comment)
