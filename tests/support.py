"""Helpers for writing small test tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lakesteward.plans.catalog.assets import OWNER_COLUMNS, TABLE_NAME_PARTS
from lakesteward.plans.orders.model import ORDER_TABLES
from lakesteward.sources.schemas import DECLARED_SCHEMAS

TABLE_NAMES = (*ORDER_TABLES, *DECLARED_SCHEMAS)

Record = Mapping | Sequence


class Stopped(Exception):
    """Raised by a test to interrupt a job at a chosen point."""


def sample_dir(scale: str = "sf0.001") -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@cache
def _stored_schema(name: str) -> pa.Schema:
    schema = pq.read_schema(f"{sample_dir()}/{name}.parquet")
    return pa.schema(field.with_nullable(True) for field in schema)


def write_table(path: Path, name: str, records: Iterable[Record]) -> None:
    """Write mappings or positional records to Parquet, filling missing columns with nulls."""
    schema = _stored_schema(name)
    rows = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(
    data_dir: Path, records_by_table: Mapping[str, Iterable[Record]]
) -> str:
    """Write or overwrite the given tables, and create empty tables for any still missing."""
    for name in TABLE_NAMES:
        path = data_dir / f"{name}.parquet"
        if name in records_by_table or not path.exists():
            write_table(path, name, records_by_table.get(name, []))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def to_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset for order-independent comparison.

    Doubles are rounded to 13 significant digits because engines differ in the last digits.
    """
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        tuple(
            f"{value + 0.0:.13g}" if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns))
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    assert actual.schema.names == expected.schema.names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (list(actual_rows - expected_rows), list(expected_rows - actual_rows)) == (
        [],
        [],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, selecting only ``columns`` if given."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss by invalidating all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def march(day: float, hours: float = 0, minutes: float = 0) -> datetime:
    """Return a timestamp in March 2025, the month used by the default report dates."""
    return datetime(2025, 3, 1) + timedelta(days=day - 1, hours=hours, minutes=minutes)


def assert_estimates_within_tolerance(
    result: DataFrame, exact_sql: str, data_dir: str
) -> None:
    """Assert trailing ``approx_`` columns are within 5% of exact counts and other columns match."""
    num_keys = sum(not name.startswith("approx_") for name in result.columns)
    estimates = {row[:num_keys]: row[num_keys:] for row in to_multiset(result)}
    exact = {
        row[:num_keys]: row[num_keys:]
        for row in to_multiset(run_sql(exact_sql, data_dir))
    }
    assert estimates == {
        key: pytest.approx(counts, rel=0.05) for key, counts in exact.items()
    }


def area_under_roc(scored: DataFrame, label_column: str) -> float:
    """Compute the ROC AUC of ``score`` against a boolean label, counting ties as half."""
    pdf = scored.select(label_column, "score").toArrow().to_pandas()
    ranks = pdf["score"].rank()[pdf[label_column]]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(pdf) - len(ranks))


def make_catalog_entry(full_name: str, *columns: str | tuple, **details) -> dict:
    """Build a ``catalog_tables`` row. Each column is a name or a (name, type, comment) tuple."""
    column_specs = [
        (col, "int", None) if isinstance(col, str) else col for col in columns
    ]
    return {
        **dict(zip(TABLE_NAME_PARTS, full_name.split("."))),
        **dict.fromkeys(OWNER_COLUMNS.values(), "nobody"),
        "table_type": "MANAGED",
        "certified": False,
        "table_columns": column_specs,
        **details,
    }


def tag(full_name: str, column: str | None, key: str, value: str | None) -> tuple:
    """Build an ``asset_tags`` row."""
    return *full_name.split("."), column, key, value


def make_audit_event(
    event_id: int,
    time: datetime,
    email: str | None,
    action: str = "getTable",
    **parameters,
) -> tuple:
    """Build an ``audit_log`` row for a catalog service event."""
    return (
        event_id,
        time,
        time.date(),
        (email,),
        "catalog",
        action,
        list(parameters.items()),
    )


def grant_log(*changes: tuple) -> list[tuple]:
    """Build ``grant_log`` rows with one change per day, starting on March 1."""
    return [(day, march(day), *change) for day, change in enumerate(changes, start=1)]
