"""Catalog jobs that read tables from a data directory. Filters set to None match everything."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from lakesteward import defaults
from lakesteward.plans.access.governance import Governance
from lakesteward.plans.access.grants import get_active_grants
from lakesteward.plans.catalog import (
    definitions,
    discovery,
    housekeeping,
    tagging,
    teardown,
)
from lakesteward.plans.catalog.assets import filter_by_values
from lakesteward.plans.catalog.tagging import GOVERNED_TAGS
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.workspace import Workspace


def discovery_directory(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    schema: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Build the directory of tables with their descriptions, owners and tags.

    Returns one row per table. Table tags and column tags are each formatted as sorted,
    semicolon-separated ``key=value`` pairs.
    """
    tables = discovery.select_tables(
        _read_catalog_tables(spark, data_dir), catalog, schema, names
    )
    return discovery.build_table_directory(
        tables, _read_tags(spark, data_dir, catalog, schema)
    )


def list_tables(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    schema: str | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """List table names and descriptions, sorted by name."""
    return discovery.list_tables(
        discovery.select_tables(
            _read_catalog_tables(spark, data_dir), catalog, schema, names
        )
    )


def list_table_tags(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """List table-level tags, sorted by table and tag key."""
    return discovery.list_table_tags(_read_tags(spark, data_dir, catalog, schema))


def find_columns(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = ("p_partkey", "l_partkey"),
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Find the tables that contain the given columns, to help identify join keys.

    Returns one row per column that exactly matches one of ``names``, with its type and comment.
    """
    tables = discovery.select_tables(
        _read_catalog_tables(spark, data_dir), catalog, schema
    )
    return discovery.find_columns(tables, names)


def column_tag_inventory(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """List all tagged columns with their type and owner, to help locate sensitive data.

    Tags on dropped tables and columns are included, with a null owner or type.
    """
    tables = discovery.select_tables(
        _read_catalog_tables(spark, data_dir), catalog, schema
    )
    return discovery.column_tag_inventory(
        _read_tags(spark, data_dir, catalog, schema), tables
    )


def search_by_tag(
    spark: SparkSession,
    data_dir: str,
    key: str = "domain",
    value: str | None = "procurement",
) -> DataFrame:
    """Find the tables and views with the given tag.

    Key and value must match exactly, and a value of None matches any. Column tags aren't searched.
    """
    return discovery.search_by_tag(
        _read_catalog_tables(spark, data_dir), _read_tags(spark, data_dir), key, value
    )


def search_assets(
    spark: SparkSession,
    data_dir: str,
    text: str = "orders",
    table_type: str | None = None,
    catalog: str | None = None,
) -> DataFrame:
    """Search tables and views by name, returning their owner and certification status.

    ``text`` is matched as a literal, case-insensitive substring of the unqualified table name.
    """
    return discovery.search_assets(
        _read_catalog_tables(spark, data_dir), text, table_type, catalog
    )


def locate_source_schemas(
    spark: SparkSession,
    data_dir: str,
    lake_suffix: str = "factory_master",
    warehouse_table: str = "sensor_readings",
) -> DataFrame:
    """Find the schema holding the factory's lake or warehouse tables in each foreign catalog.

    The lake schema ends with ``lake_suffix`` and the warehouse schema contains ``warehouse_table``.
    If no schema matches, falls back to the first candidate in name order.
    """
    return discovery.locate_source_schemas(
        _read_catalog_tables(spark, data_dir), lake_suffix, warehouse_table
    )


def tag_usage(
    spark: SparkSession,
    data_dir: str,
    governed: Mapping[str, Sequence[str]] = GOVERNED_TAGS,
) -> DataFrame:
    """Count uses of each governed tag key, to assess the impact of altering or dropping it.

    Returns one row per governed key, including unused keys, with a count of invalid values.
    """
    return tagging.count_tag_usage(_read_tags(spark, data_dir), governed)


def validate_tag_requests(
    spark: SparkSession,
    data_dir: str,
    governed: Mapping[str, Sequence[str]] = GOVERNED_TAGS,
) -> DataFrame:
    """Validate each tag change request against the allowed values for its key.

    Returns one row per distinct request, with a ``verdict`` of ``accepted``, ``malformed`` or
    ``value_not_allowed``. Neither the target nor the requester's privileges are checked.
    """
    audit = Dataset(spark, data_dir).table("audit_log")
    return tagging.validate_requests(audit, governed).drop("event_time")


def merge_tag_changes(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    governed: Mapping[str, Sequence[str]] = GOVERNED_TAGS,
) -> DataFrame:
    """Merge valid SET and UNSET requests into the tag store.

    Each tag takes its latest valid request by event time, regardless of arrival order. Rejected
    requests are saved with the rejection reason. Returns the active tags after the merge.
    """
    store = tagging.TagStore(workspace or Workspace.scratch(spark), governed)
    store.start_from(_read_tags(spark, data_dir))
    store.apply_requests(Dataset(spark, data_dir).table("audit_log"))
    return store.current()


def governed_tag_lifecycle(
    spark: SparkSession,
    data_dir: str,
    changes: Mapping[str, Mapping] = definitions.STANDARD_CHANGES,
    as_of: date = defaults.REPORT_DATE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Define, alter and drop governed tags, and report the impact of each stage.

    Returns one row per stage and key, with counts of uses, invalid uses, rejected requests, usable
    policies and principals allowed to assign the tag. Input tables are not modified.
    """
    dataset = Dataset(spark, data_dir)
    as_of_time = datetime.combine(as_of, time.min)
    workspace = workspace or Workspace.scratch(spark)
    audit = dataset.table("audit_log")
    return definitions.run_tag_lifecycle(
        Governance.read(dataset), audit, changes, as_of_time, workspace
    )


def schema_inventory(
    spark: SparkSession,
    data_dir: str,
    catalog: str = defaults.CATALOG,
    prefix: str = defaults.PERSONAL_SCHEMA_PREFIX,
) -> DataFrame:
    """Count the objects in personal schemas by type and format, ahead of a cleanup."""
    return housekeeping.schema_inventory(
        _read_catalog_tables(spark, data_dir), catalog, prefix
    )


def teardown_plan(
    spark: SparkSession,
    data_dir: str,
    catalog: str = defaults.CATALOG,
    prefix: str = defaults.PERSONAL_SCHEMA_PREFIX,
) -> DataFrame:
    """List the ordered steps to remove policies, grants, shares and tables in personal schemas.

    This is a dry run. Each table's row shows whether dropping it deletes its data, and how many
    tables outside these schemas depend on it.
    """
    dataset = Dataset(spark, data_dir)
    governance = Governance.read(dataset)
    lineage = dataset.table("lineage_log")
    return teardown.build_teardown_steps(governance, lineage, f"{catalog}.{prefix}")


def user_namespaces(
    spark: SparkSession, data_dir: str, prefix: str = defaults.PERSONAL_SCHEMA_PREFIX
) -> DataFrame:
    """Derive each user's personal schema name and flag name collisions.

    The name is based on the local part of the email address, normalized to at most 40 lowercase
    letters, digits and underscores.
    """
    return housekeeping.derive_user_namespaces(
        Dataset(spark, data_dir).table("group_members"), prefix
    )


def documentation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables and columns with a description in each schema.

    Blank comments are treated as missing. Undocumented certified tables get a separate count.
    """
    return housekeeping.compute_documentation_coverage(
        _read_catalog_tables(spark, data_dir)
    )


def unused_tables(
    spark: SparkSession, data_dir: str, unused_since: date = defaults.RECENT_SINCE
) -> DataFrame:
    """Find unshared tables that have not been used since ``unused_since``.

    Reads, queries, credential requests and downstream lineage events all count as usage.
    ``last_used`` is null for a table that was never used.
    """
    audit, lineage = Dataset(spark, data_dir).tables("audit_log", "lineage_log")
    return housekeeping.find_unused_tables(
        _read_catalog_tables(spark, data_dir), audit, lineage, unused_since
    )


def dangling_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags, policies, grants and ownerships that reference missing objects or principals.

    Returns one row per problem type and missing name, with its reference count.
    """
    tables, tags, policies, grant_log, members = Dataset(spark, data_dir).tables(
        "catalog_tables", "asset_tags", "access_policies", "grant_log", "group_members"
    )
    grants = get_active_grants(grant_log)
    return housekeeping.find_dangling_metadata(tables, tags, policies, grants, members)


def _read_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).table("catalog_tables")


def _read_tags(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    tags = Dataset(spark, data_dir).table("asset_tags")
    return filter_by_values(tags, catalog_name=catalog, schema_name=schema)
