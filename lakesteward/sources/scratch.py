"""Intermediate results stored in the cluster's shared folder, where they survive executor loss."""

import tempfile
from urllib.parse import unquote
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from lakesteward.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Unique per process, so folders and schemas with this name contain only this process's output.
_RUN_NAME = f"scratch_{uuid4().hex}"

_FOLDER_OF_TABLE: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_MOST_FOOTERS = 8


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lakesteward-"))
    return context.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under this run's scratch folder."""
    return (_get_run_folder(spark) / uuid4().hex).uri


def new_scratch_schema() -> str:
    """Return a unique schema name scoped to this run."""
    return f"{_RUN_NAME}_{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder and read it back, so it is computed only once.

    This truncates its lineage and gives the optimizer accurate size statistics for deciding
    whether to broadcast it in a later join.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark)
    rows.write.parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _FOLDER_OF_TABLE[table] = folder
    return table


def get_row_count_from_footers(rows: DataFrame) -> int | None:
    """Return the row count from Parquet footers for a materialized table with few files, else None."""
    files = rows.inputFiles() if rows in _FOLDER_OF_TABLE else None
    if files is None or len(files) > _MOST_FOOTERS:
        return None
    return sum(
        Location(rows.sparkSession, unquote(uri)).parquet_row_count() for uri in files
    )


def row_count(rows: DataFrame) -> int:
    """Count rows, using Parquet footers where possible to avoid a Spark job."""
    footer_row_count = get_row_count_from_footers(rows)
    return rows.count() if footer_row_count is None else footer_row_count


def delete_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        folder = Location(table.sparkSession, _FOLDER_OF_TABLE.pop(table))
        folder.file_system.delete(folder.hadoop_path, True)


def cleanup_scratch(spark: SparkSession) -> None:
    """Remove this run's scratch schemas and files. Call only after its results are consumed."""
    for schema in spark.catalog.listDatabases(f"{_RUN_NAME}_*"):
        spark.sql(f"DROP SCHEMA {schema.name} CASCADE")
    folder = _get_run_folder(spark)
    folder.file_system.delete(folder.hadoop_path, True)


def _get_run_folder(spark: SparkSession) -> Location:
    return Location(spark, get_shared_folder(spark)) / _RUN_NAME
