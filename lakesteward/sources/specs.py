"""Table specs and validation of incoming data against them before loading."""

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    lit,
    map_filter,
    map_from_arrays,
    when,
)

from lakesteward.sources.files import Location

MISSING_VALUE = "missing_value"
WRONG_TYPE = "wrong_type"
TOO_LONG = "too_long"


@dataclass(frozen=True)
class Field:
    """A column definition. The default applies to a missing column, never to null values."""

    name: str
    data_type: str
    comment: str
    required: bool = True
    max_length: int | None = None
    default: str | int | None = None

    @property
    def sql_type(self) -> str:
        """The column type for use in a CREATE TABLE statement."""
        return f"varchar({self.max_length})" if self.max_length else self.data_type


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first field is the id column."""

    name: str
    comment: str
    fields: tuple[Field, ...]

    @property
    def id_column(self) -> str:
        """The name of the column expected to uniquely identify a row."""
        return self.fields[0].name

    @property
    def column_comments(self) -> dict[str, str]:
        """Column comments keyed by column name."""
        return {field.name: field.comment for field in self.fields}


def select_valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid rows with the spec's columns and types. Values are never truncated."""
    is_valid = coalesce(
        *(_validation_error_expr(df, field) for field in spec.fields)
    ).isNull()
    return df.filter(is_valid).select(
        *(
            _column_or_default(df, field).try_cast(field.data_type).alias(field.name)
            for field in spec.fields
        )
    )


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the invalid rows as received, with a ``problems`` map of column name to error code."""
    errors = {field.name: _validation_error_expr(df, field) for field in spec.fields}
    error_map = map_from_arrays(lit(list(errors)), array(*errors.values()))
    return df.filter(coalesce(*errors.values()).isNotNull()).withColumn(
        "problems", map_filter(error_map, lambda _, error: error.isNotNull())
    )


def quarantine_invalid_rows(
    df: DataFrame, spec: TableSpec, folder: Location, load_id: str
) -> DataFrame:
    """Write the invalid rows to this load's quarantine partition and return them."""
    invalid_df = rejected_rows(df, spec)
    partition_folder = folder / f"load={quote(load_id, safe='')}"
    invalid_df.write.parquet(partition_folder.uri, mode="overwrite")
    return partition_folder.read_parquet(invalid_df.schema)


def _column_or_default(df: DataFrame, field: Field) -> Column:
    return col(field.name) if field.name in df.columns else lit(field.default)


def _validation_error_expr(df: DataFrame, field: Field) -> Column:
    raw = _column_or_default(df, field)
    typed = raw.try_cast(field.data_type)
    error = when(raw.isNotNull() & typed.isNull(), WRONG_TYPE)
    if field.required:
        error = error.when(raw.isNull(), MISSING_VALUE)
    if field.max_length:
        error = error.when(char_length(typed) > field.max_length, TOO_LONG)
    return error
