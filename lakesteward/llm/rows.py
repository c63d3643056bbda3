"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

DOCUMENT_KEY = ["ordinal", "variant"]

_MAX_ORDINAL = 2**63 - 1


def document_key() -> dict[str, Column]:
    """Return two non-null columns that identify and order documents by id, then by text hash."""
    return {
        "ordinal": coalesce(col("doc_id").cast("long"), lit(_MAX_ORDINAL)),
        "variant": xxhash64(utf8("text")),
    }


def utf8(text_column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text_column).cast("binary"), lit(b""))


def wrap_rows(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions and add temporary columns."""
    row_struct = struct("*").alias("row")
    return rows.select(
        row_struct, *(column.alias(name) for name, column in temp_columns.items())
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the input columns and add the result columns, replacing any with the same name."""
    restored_columns = [
        (
            results.pop(name.lower()).alias(name.lower())
            if name.lower() in results
            else col("row")[name].alias(name)
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *restored_columns, *(column.alias(name) for name, column in results.items())
    )


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` rows, selected by row hash.

    Each partition is filtered first, so the final task's input stays on the order of ``limit``.
    """
    row_hash = xxhash64(*rows.columns)
    fraction = (2 * limit + 100) / max(rows.count(), 1)
    return (
        rows.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )
