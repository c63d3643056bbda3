"""Run NumPy code on Arrow batches in Spark tasks and materialize intermediate results."""

import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from lakesteward.llm.rows import utf8
from lakesteward.llm.texts import Texts, slice_bounds
from lakesteward.sources.scratch import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Several copies of each batch are held at once, in JVM off-heap memory and in the Python worker.
BATCH_SIZE = "8m"


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the shared directory and delete its upstream shuffle files.

    This limits a job's shuffle disk usage to that of its largest step, not the sum of all steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Iterable]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield batches as sequences of columns."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        for columns in func(batch for batch in batches if batch.num_rows):
            yield from pa.table(list(columns), schema=arrow_schema).to_batches()
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Iterable], schema: str
) -> DataFrame:
    """Apply ``func``, which returns columns, to each group. The caller must bound group sizes."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.table(list(func(group)), schema=arrow_schema), schema
    )


def map_texts(
    func: Callable[..., Iterable],
    return_type: str,
    text_column: str,
    *extra_columns: str,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of ``Texts`` and any extra columns."""
    _prepare_session(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        texts, *extras = columns
        results = [
            pa.array(
                func(Texts.of(texts[chunk]), *(extra[chunk] for extra in extras)),
                arrow_type,
            )
            for chunk in slice_bounds(texts)
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return arrow_udf(run, return_type)(utf8(text_column), *extra_columns)


def count_buckets(
    docs: DataFrame, bucket_func: Callable[[Texts], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Count the occurrences of each of ``num_buckets`` buckets across all document texts.

    Each task pre-aggregates its own texts, so neither the shuffle size nor the result size grows
    with the number of documents or the frequency of any single word.
    """

    def count_partition(batches):
        totals = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for chunk in slice_bounds(batch[0]):
                np.add.at(totals, bucket_func(Texts.of(batch[0][chunk])), 1)
        nonempty_buckets = np.flatnonzero(totals)
        yield nonempty_buckets, totals[nonempty_buckets]

    partial_counts = map_partitions(
        docs.select(utf8("text")), count_partition, "bucket int, n long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(num_buckets, np.int64)
    totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
    return totals


@cache
def _prepare_session(spark: SparkSession) -> None:
    """Once per session, ship the package and set the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, BATCH_SIZE)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, even if it is not installed."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    # Spark distributes local files to executors itself, so nothing is left in the shared directory.
    temp_dir = Path(tempfile.mkdtemp(prefix="lakesteward-")).resolve()
    archive_path = temp_dir / f"{package_dir.name}_{uuid4().hex}.zip"
    with zipfile.ZipFile(archive_path, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    spark.sparkContext.addPyFile(str(archive_path))
