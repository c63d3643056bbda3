"""Warehouse implementations backed by a JDBC database or by catalog tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from typing import Protocol
from urllib.parse import quote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    repeat,
)
from pyspark.sql.types import IntegralType

from lakesteward.functions.names import quote_identifier, quote_string_literal
from lakesteward.sources.dataset import TableSource
from lakesteward.sources.scratch import materialize
from lakesteward.sources.specs import Field, TableSpec
from lakesteward.sources.workspace import Workspace

logger = logging.getLogger(__name__)

ROW_COUNT_COLUMN = "tallied_rows"

# SQL expressions, by JDBC subprotocol, that distinguish strings the database's collation treats as
# equal. The default works for any case-sensitive database that may ignore trailing spaces.
EXACT_MATCH_TEMPLATES = {
    "mariadb": "CAST({} AS BINARY)",
    "mysql": "CAST({} AS BINARY)",
    "postgresql": "MD5({} || '.')",
    "sqlserver": "CAST({} + '.' AS VARBINARY(8000))",
}
DEFAULT_EXACT_MATCH_TEMPLATE = "LENGTH({} || '.')"


class Warehouse(TableSource, Protocol):
    """A store of append-only tables defined by table specs."""

    def create_if_absent(self, spec: TableSpec) -> None:
        """Create the table if it doesn't exist, applying the parts of the spec the store supports."""

    def append(self, spec: TableSpec, df: DataFrame, load_id: str) -> tuple[int, int]:
        """Append validated rows once per ``load_id``; return the load's row and distinct id counts."""

    def tally(
        self, name: str, keys: Sequence[str], sums: Sequence[str] = (), **filters: str
    ) -> DataFrame:
        """Return the rows matching the string equality filters, possibly pre-aggregated by ``keys``.

        Use ``row_count_expr`` and ``non_null_count_expr`` to get the counts each row represents.
        """


def row_count_expr(df: DataFrame) -> Column:
    """Return an expression for the source row count of each row, whether pre-aggregated or raw."""
    return (
        col(ROW_COUNT_COLUMN)
        if ROW_COUNT_COLUMN in df.columns
        else lit(1).cast("bigint")
    )


def non_null_count_expr(df: DataFrame, column: str) -> Column:
    """Return an expression for each row's count of non-null source values in a summed column."""
    if ROW_COUNT_COLUMN in df.columns:
        return col(f"{column}_values")
    return col(column).isNotNull().cast("bigint")


class TableWarehouse:
    """A warehouse backed by a workspace's Parquet tables instead of a database."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace

    def table(self, name: str) -> DataFrame:
        """Read the table without its ``load_id`` partition column."""
        return self.workspace.table(name).drop("load_id")

    def tally(
        self, name: str, keys: Sequence[str], sums: Sequence[str] = (), **filters: str
    ) -> DataFrame:
        """Return the matching rows unaggregated, since Spark already does map-side aggregation."""
        return _apply_equality_filters(self.table(name), filters).select(*keys, *sums)

    def create_if_absent(self, spec: TableSpec) -> None:
        """Create the table with its types, lengths, defaults and comments, partitioned by load."""
        if self.workspace.has(spec.name):
            return
        columns = ", ".join(
            f"{quote_identifier(field.name)} {field.sql_type} {_default_clause(field, quote_string_literal)} "
            f"COMMENT {quote_string_literal(field.comment)}"
            for field in spec.fields
        )
        self.workspace.spark.sql(
            f"CREATE TABLE {self.workspace.qualified(spec.name)} ({columns}, load_id string) "
            f"USING parquet PARTITIONED BY (load_id) COMMENT {quote_string_literal(spec.comment)} "
            f"LOCATION {quote_string_literal(self.workspace.folder(spec.name).uri)}"
        )
        if not self.workspace.folder(spec.name).is_empty():
            self.workspace.spark.catalog.recoverPartitions(
                self.workspace.qualified(spec.name)
            )

    def append(self, spec: TableSpec, df: DataFrame, load_id: str) -> tuple[int, int]:
        """Write the load to its own partition, overwriting any output of an interrupted attempt."""
        load_id = quote(load_id, safe="")
        commit_marker = self.workspace.folder(f"{spec.name}_loads") / f"{load_id}.done"
        if not commit_marker.exists():
            self.workspace.spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(:target) PARTITION (load_id = {quote_string_literal(load_id)}) "
                "SELECT * FROM {rows}",
                {"target": self.workspace.qualified(spec.name)},
                rows=df,
            )
            commit_marker.write_text("")
        loaded_df = self.workspace.table(spec.name).filter(col("load_id") == load_id)
        return tuple(loaded_df.agg(count("*"), count_distinct(spec.id_column)).first())


class JdbcWarehouse:
    """A relational database schema registered as a Spark catalog.

    Projections, filters and aggregates are pushed down to the database. Many databases ignore
    trailing spaces or case when comparing strings, so ``tally`` groups by an exact-match expression
    and reapplies its filters in Spark. Other string comparisons are pushed down only if
    ``exact_text`` declares that the database compares strings exactly. ``properties`` are JDBC
    options such as the user, and ``connections`` limits how many tasks connect concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        schema: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        exact_text: bool = False,
    ):
        self.spark = spark
        self.url = url
        self.schema = schema
        self.properties = dict(properties or {})
        self.connections = connections
        self.exact_text = exact_text
        self.catalog = f"warehouse_{uuid4().hex}"
        conf_key = f"spark.sql.catalog.{self.catalog}"
        spark.conf.set(
            conf_key,
            "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
        )
        for option, value in {
            **self.properties,
            "url": url,
            "preferTimestampNTZ": "true",
        }.items():
            spark.conf.set(f"{conf_key}.{option}", value)

    def table(self, name: str) -> DataFrame:
        """Read the remote table, range-partitioned on its first column if that is an integer."""
        first_column = self.spark.table(self._qualified(name)).columns[0]
        reader = self.spark.read.options(**self._ranges(name, first_column))
        df = reader.table(self._qualified(name))
        if self.exact_text:
            return df
        # No JDBC dialect translates this no-op, so it blocks pushdown on string columns.
        string_columns = [
            column for column, data_type in df.dtypes if data_type == "string"
        ]
        return df.withColumns({column: repeat(column, 1) for column in string_columns})

    def tally(
        self, name: str, keys: Sequence[str], sums: Sequence[str] = (), **filters: str
    ) -> DataFrame:
        """Aggregate by ``keys`` in the database, reading in parallel if the first is an integer."""
        types = dict(self.spark.table(self._qualified(name)).dtypes)
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quote_name = dialect.quoteIdentifier
        match_template = EXACT_MATCH_TEMPLATES.get(
            self.url.split(":")[1], DEFAULT_EXACT_MATCH_TEMPLATE
        )
        keys = list(dict.fromkeys([*keys, *filters]))
        string_keys = [quote_name(key) for key in keys if types[key] == "string"]
        group_exprs = [*map(quote_name, keys), *map(match_template.format, string_keys)]
        outputs = {key: (quote_name(key), types[key]) for key in keys}
        outputs[ROW_COUNT_COLUMN] = ("COUNT(*)", "bigint")
        for column in sums:
            outputs[column] = _build_sum_sql(quote_name(column), types[column])
            outputs[f"{column}_values"] = (f"COUNT({quote_name(column)})", "bigint")
        select_list = ", ".join(
            f"{sql} AS {quote_name(alias)}" for alias, (sql, _) in outputs.items()
        )
        predicate = " AND ".join(
            f"{quote_name(key)} = {_quote_literal(value)}"
            for key, value in filters.items()
        )
        query = (
            f"SELECT {select_list} FROM {quote_name(self.schema)}.{quote_name(name)} "
            f"WHERE {predicate or '1 = 1'} GROUP BY {', '.join(group_exprs)}"
        )
        options = {
            **self.properties,
            **self._ranges(name, keys[0]),
            "pushDownPredicate": "false",
        }
        df = self.spark.read.jdbc(self.url, f"({query}) tally", properties=options)
        typed_df = df.select(
            *(col(alias).cast(data_type) for alias, (_, data_type) in outputs.items())
        )
        return _apply_equality_filters(typed_df, filters)

    def create_if_absent(self, spec: TableSpec) -> None:
        """Create the table with its types, lengths, defaults and NOT NULL constraints."""
        if not self.spark.catalog.tableExists(self._qualified(f"{spec.name}_loads")):
            self._execute(
                f"CREATE TABLE {_quote_identifier(self.schema, f'{spec.name}_loads')} "
                '("load_id" varchar(200) NOT NULL PRIMARY KEY, "rows" bigint, "ids" bigint)'
            )
        if self.spark.catalog.tableExists(self._qualified(spec.name)):
            return
        table = _quote_identifier(self.schema, spec.name)
        columns = ", ".join(
            f"{_quote_identifier(field.name)} {_standard_type(field)} {_default_clause(field, _quote_literal)} "
            f"{'NOT NULL' if field.required else ''}"
            for field in spec.fields
        )
        self._execute(f"CREATE TABLE {table} ({columns})")
        try:
            self._execute(f"COMMENT ON TABLE {table} IS {_quote_literal(spec.comment)}")
            for name, comment in spec.column_comments.items():
                self._execute(
                    f"COMMENT ON COLUMN {table}.{_quote_identifier(name)} IS {_quote_literal(comment)}"
                )
        except Py4JJavaError as error:
            logger.warning(
                "%s takes no comments: %s", table, error.java_exception.getMessage()
            )

    def append(self, spec: TableSpec, df: DataFrame, load_id: str) -> tuple[int, int]:
        """Append the load unless ``<name>_loads`` already records it; return the recorded counts."""
        loads = self.spark.table(self._qualified(f"{spec.name}_loads"))
        load_counts = loads.filter(col("load_id") == load_id).select("rows", "ids")
        if load_counts.isEmpty():
            self._insert(spec, df, load_id)
        return tuple(load_counts.first())

    def _insert(self, spec: TableSpec, df: DataFrame, load_id: str) -> None:
        """Insert the rows atomically and exactly once.

        A task retried after committing would insert duplicates, so rows get unique ids and go to a
        staging table first. A single transaction inserts the deduplicated rows and records the load.
        """
        staging_name = f"load_{uuid4().hex}"
        staging_table = _quote_identifier(self.schema, staging_name)
        with_row_id = materialize(
            df.withColumn("load_row", monotonically_increasing_id())
        )
        columns = ", ".join(_quote_identifier(field.name) for field in spec.fields)
        cast_exprs = ", ".join(
            f"CAST({_quote_identifier(field.name)} AS {_standard_type(field)}) AS {_quote_identifier(field.name)}"
            for field in spec.fields
        )
        from_clause = f"FROM (SELECT DISTINCT {_quote_identifier('load_row')}, {cast_exprs} FROM {staging_table}) staged"
        try:
            writer = with_row_id.write.option("numPartitions", self.connections)
            writer.jdbc(self.url, staging_table, properties=self.properties)
            self._execute(
                f"INSERT INTO {_quote_identifier(self.schema, spec.name)} ({columns}) SELECT {columns} {from_clause}",
                f"INSERT INTO {_quote_identifier(self.schema, f'{spec.name}_loads')} "
                f"SELECT {_quote_literal(load_id)}, COUNT(*), COUNT(DISTINCT {_quote_identifier(spec.id_column)}) "
                + from_clause,
            )
        finally:
            if self.spark.catalog.tableExists(self._qualified(staging_name)):
                self._execute(f"DROP TABLE {staging_table}")

    def _ranges(self, name: str, key: str) -> dict[str, str]:
        """Return the JDBC options for a partitioned read, if ``key`` is an integer column."""
        df = self.spark.table(self._qualified(name))
        if self.connections < 2 or not isinstance(
            df.schema[key].dataType, IntegralType
        ):
            return {}
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        bounds = {
            "lowerBound": min_key,
            "upperBound": max_key,
            "numPartitions": self.connections,
        }
        options = {
            "partitionColumn": key,
            **{option: str(value) for option, value in bounds.items()},
        }
        return {} if min_key is None else options

    def _qualified(self, name: str) -> str:
        return quote_identifier(self.catalog, self.schema, name)

    def _execute(self, *statements: str) -> None:
        """Run the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.properties)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
                connection.commit()
            finally:
                connection.rollback()


def _build_sum_sql(column: str, data_type: str) -> tuple[str, str]:
    """Return a SQL sum that won't overflow the column's type, and the Spark type of its result."""
    if data_type.startswith("decimal"):
        widened_type = f"decimal(31,{data_type.partition(',')[2]}"
        return f"SUM(CAST({column} AS {widened_type}))", widened_type
    if data_type.endswith("int"):
        return f"SUM(CAST({column} AS decimal(31,0)))", "bigint"
    return f"SUM({column})", "double"


def _apply_equality_filters(df: DataFrame, filters: Mapping[str, str]) -> DataFrame:
    for column, value in filters.items():
        df = df.filter(col(column) == value)
    return df


def _default_clause(field: Field, quote_fn: Callable[[str], str]) -> str:
    if field.default is None:
        return ""
    return f"DEFAULT {quote_fn(field.default) if isinstance(field.default, str) else field.default}"


def _standard_type(field: Field) -> str:
    return "timestamp" if field.data_type == "timestamp_ntz" else field.sql_type


def _quote_identifier(*parts: str) -> str:
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
