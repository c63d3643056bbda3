"""Load validated factory data into the lake and the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    char_length,
    count,
    count_distinct,
    count_if,
    lit,
    map_values,
    xxhash64,
    zeroifnull,
)

from lakesteward.operators.combine import run_concurrently
from lakesteward.plans.factory.model import LAKE_TABLES, WAREHOUSE_TABLES
from lakesteward.sources import lake, specs
from lakesteward.sources.dataset import Dataset, create_literal_df
from lakesteward.sources.specs import TableSpec
from lakesteward.sources.warehouse import Warehouse
from lakesteward.sources.workspace import Workspace

LAKE_REPORT_SCHEMA = """
    table_name string, input_rows bigint, rejected_rows bigint, stored_rows bigint,
    distinct_ids bigint, text_length bigint"""

LOAD_REPORT_SCHEMA = """
    table_name string, input_rows bigint, null_rejects bigint, length_rejects bigint,
    loaded_rows bigint, distinct_ids bigint"""


def publish_lake(
    feeds: Dataset, workspace: Workspace, formats: Mapping[str, str]
) -> DataFrame:
    """Overwrite the three lake tables and return input and output metrics for each."""

    def publish_table(spec: TableSpec) -> tuple:
        raw_df = feeds.raw(spec.name)
        stored_df = lake.publish_table(
            workspace, spec, specs.select_valid_rows(raw_df, spec), formats[spec.name]
        )
        string_columns = [
            field.name for field in spec.fields if field.data_type == "string"
        ]
        text_length = sum(
            zeroifnull(F.sum(char_length(name))) for name in string_columns
        )
        metrics = stored_df.agg(
            count("*"), count_distinct(spec.id_column), text_length
        ).first()
        return (
            spec.name,
            raw_df.count(),
            specs.rejected_rows(raw_df, spec).count(),
            *metrics,
        )

    report = run_concurrently(workspace.spark, publish_table, LAKE_TABLES)
    return create_literal_df(workspace.spark, report, LAKE_REPORT_SCHEMA)


def load_warehouse(
    feeds: Dataset,
    warehouse: Warehouse,
    workspace: Workspace,
    load_id: str | None = None,
) -> DataFrame:
    """Append the three feeds and return load metrics for each.

    Invalid rows are quarantined in ``<table>_rejects`` directories. Tables that already contain the
    load are skipped. If ``load_id`` is omitted, it is derived from the feed's row count and checksum.
    """

    def load_table(spec: TableSpec) -> tuple:
        raw_df = feeds.raw(spec.name)
        checksum_expr = F.sum(xxhash64(*raw_df.columns).cast("decimal(38,0)"))
        input_count, checksum = raw_df.agg(
            count("*"), lit(0) if load_id else checksum_expr
        ).first()
        resolved_load_id = load_id or f"{input_count}_rows_{checksum}"
        rejected_df = specs.quarantine_invalid_rows(
            raw_df, spec, workspace.folder(f"{spec.name}_rejects"), resolved_load_id
        )
        warehouse.create_if_absent(spec)
        loaded_counts = warehouse.append(
            spec, specs.select_valid_rows(raw_df, spec), resolved_load_id
        )

        has_missing_value = array_contains(map_values("problems"), specs.MISSING_VALUE)
        rejected_counts = rejected_df.agg(
            count_if(has_missing_value), count_if(~has_missing_value)
        ).first()
        return spec.name, input_count, *rejected_counts, *loaded_counts

    report = run_concurrently(workspace.spark, load_table, WAREHOUSE_TABLES)
    return create_literal_df(workspace.spark, report, LOAD_REPORT_SCHEMA)
