"""Access control jobs over a directory of tables. Readers are always explicit, never inferred."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakesteward import defaults
from lakesteward.functions.numbers import cast_decimals_to_double
from lakesteward.operators.combine import run_concurrently, union_all
from lakesteward.plans.access import (
    exposure,
    grants,
    hygiene,
    policies,
    policy_sets,
    principals,
    privileges,
    protections,
    reading,
    removals,
    reviews,
    rollout,
)
from lakesteward.plans.access.clearances import Clearance, look_up_clearances
from lakesteward.plans.access.governance import Governance
from lakesteward.plans.catalog.assets import filter_by_values
from lakesteward.plans.orders.model import ORDER_TABLES, Sales
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.warehouse import Warehouse
from lakesteward.sources.workspace import Workspace


def membership_flags(
    spark: SparkSession,
    data_dir: str,
    flags: Mapping[str, str] = principals.MEMBERSHIP_FLAGS,
) -> DataFrame:
    """Flag each user's membership in the groups referenced by policies.

    One row per user, with one column per entry in ``flags``. Group names must match exactly.
    """
    return principals.membership_flags(
        Dataset(spark, data_dir).table("group_members"), flags
    )


def current_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the active grants from the history of grants and revokes.

    Events apply in ``seq`` order, regardless of arrival time. A revoke affects only its own
    securable, and a later grant restores the privilege.
    """
    return grants.get_active_grants(Dataset(spark, data_dir).table("grant_log"))


def grants_on_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the direct and inherited SELECT grants for each table.

    One row per table and SELECT grant on it, its schema or its catalog. Groups aren't expanded.
    """
    return grants.grants_on_tables(
        *Dataset(spark, data_dir).tables("catalog_tables", "grant_log")
    )


def grants_on_object(
    spark: SparkSession,
    data_dir: str,
    securable_type: str = "SCHEMA",
    securable: str = defaults.SALES_SCHEMA,
) -> DataFrame:
    """List all grants on one catalog, schema, table, tag or share, or on the metastore."""
    grant_log = Dataset(spark, data_dir).table("grant_log")
    return grants.grants_on_object(grant_log, securable_type, securable)


def missing_privileges(
    spark: SparkSession, data_dir: str, group_prefix: str = defaults.TEAM_PREFIX
) -> DataFrame:
    """List the required onboarding grants that each team is missing.

    Only direct grants to the group on the exact securable count. ``reason`` distinguishes revoked
    privileges from those never granted.
    """
    members, grant_log = Dataset(spark, data_dir).tables("group_members", "grant_log")
    return grants.missing_privileges(members, grant_log, group_prefix)


def provision_team_grants(
    spark: SparkSession,
    data_dir: str,
    group_prefix: str = defaults.TEAM_PREFIX,
    as_of: date = defaults.REPORT_DATE,
) -> DataFrame:
    """Generate GRANT events for each team's missing privileges.

    Sequence numbers continue from the end of ``grant_log``. Appending the events to it gives every
    team its required privileges.
    """
    members, grant_log = Dataset(spark, data_dir).tables("group_members", "grant_log")
    return grants.build_grant_events(
        grants.missing_privileges(members, grant_log, group_prefix), grant_log, as_of
    )


def catalog_wide_grants(
    spark: SparkSession,
    data_dir: str,
    personal_prefix: str = defaults.PERSONAL_SCHEMA_PREFIX,
) -> DataFrame:
    """Find grants inherited by every schema in a catalog, including personal schemas.

    One row per SELECT or USE SCHEMA grant on a catalog, with counts of its tables and personal
    schemas and of the users who hold the grant.
    """
    inputs = Dataset(spark, data_dir).tables(
        "grant_log", "group_members", "catalog_tables"
    )
    return hygiene.catalog_wide_grants(*inputs, personal_prefix)


def redundant_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SELECT grants that can be revoked without anyone losing access.

    Each row includes the broadest covering grant, held either by the same principal on a parent
    securable or by one of the user's groups.
    """
    return hygiene.redundant_grants(
        *Dataset(spark, data_dir).tables("grant_log", "group_members")
    )


def effective_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each user's effective read access to tables.

    One row per user and readable table. USE CATALOG, USE SCHEMA and SELECT are all required and may
    come from different groups. Ownership confers all privileges on the owned securable but none on
    its parents.
    """
    inputs = Dataset(spark, data_dir).tables(
        "group_members", "grant_log", "catalog_tables"
    )
    return privileges.resolve_effective_access(*inputs)


def blocked_table_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who have SELECT on a table but lack USE CATALOG or USE SCHEMA.

    One row per user and table, listing the missing privileges.
    """
    inputs = Dataset(spark, data_dir).tables(
        "group_members", "grant_log", "catalog_tables"
    )
    return privileges.find_blocked_access(*inputs)


def table_access_changes(
    spark: SparkSession, data_dir: str, since: date = defaults.RECENT_SINCE
) -> DataFrame:
    """Report table access gained or lost through recent grants and revokes.

    Compares access at the start of ``since`` with current access, using current memberships and
    owners for both.
    """
    inputs = Dataset(spark, data_dir).tables(
        "group_members", "grant_log", "catalog_tables"
    )
    return hygiene.access_changes(*inputs, since)


def group_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables a user would lose on removal from each group, and how many they have used.

    Access is lost if the group is the only source of one of the three read privileges. Memberships
    are evaluated independently, so each row also gives that member's impact if the group is dropped.
    """
    inputs = Dataset(spark, data_dir).tables(
        "group_members", "grant_log", "catalog_tables", "audit_log"
    )
    return removals.group_removal_impact(*inputs)


def policy_coverage(
    spark: SparkSession, data_dir: str, scope: str | None = None
) -> DataFrame:
    """List policies with their bound columns, including policies that match no columns.

    A policy binds to registered columns in its scope that have its tag. An unbound policy appears
    once, with a null table and column.
    """
    access_policies, tags, tables = Dataset(spark, data_dir).tables(
        "access_policies", "asset_tags", "catalog_tables"
    )
    return policies.policy_coverage(
        filter_by_values(access_policies, scope_name=scope), tags, tables
    )


def policy_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping policies, where dropping or changing one has less effect than intended.

    One row per column with multiple masks, and one row with a null column per table with multiple
    row filters.
    """
    access_policies, tags = Dataset(spark, data_dir).tables(
        "access_policies", "asset_tags"
    )
    return policies.policy_overlaps(access_policies, tags)


def mask_customer_balances(
    spark: SparkSession,
    data_dir: str,
    readers: Sequence[str] = (defaults.ANALYST, defaults.STEWARD),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Create the SQL balance mask and apply it to the customer table for each reader.

    One row per reader and customer. Only administrators see balances; grants and tags are
    ignored.
    """
    customer, members = Dataset(spark, data_dir).tables("customer", "group_members")
    mask = protections.create_mask_function(spark, workspace)
    return reading.union_reader_views(
        {
            clearance.email: reading.apply_balance_mask(
                customer, clearance.groups, mask
            )
            for clearance in look_up_clearances(readers, members)
        }
    )


def visible_segments_by_user(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Create the SQL row filter on market segment and count the customers visible to each user.

    One row per user and visible segment. Administrators see all segments, and each sales group
    gives access to its own segment.
    """
    customer, members = Dataset(spark, data_dir).tables("customer", "group_members")
    row_filter = protections.create_filter_function(spark, workspace)
    return reading.get_visible_segments(customer, members, row_filter)


def mask_supplier_by_tag(
    spark: SparkSession,
    data_dir: str,
    readers: Sequence[str] = (defaults.ANALYST, defaults.OPERATOR),
    table: str = defaults.SUPPLIER_TABLE,
) -> DataFrame:
    """Apply tag-based column masks to the supplier table for each reader.

    One row per reader and supplier. A policy applies to the readers it targets unless they are
    exempt or administrators. Privileges and row filters are ignored.
    """
    return _read_with_policy_type(
        policies.MASK, Dataset(spark, data_dir), table, readers
    )


def filter_customers_by_tag(
    spark: SparkSession,
    data_dir: str,
    readers: Sequence[str] = (defaults.ANALYST, defaults.OPERATOR),
    table: str = defaults.CUSTOMER_TABLE,
) -> DataFrame:
    """Apply tag-based row filters to the customer table for each reader.

    One row per reader and visible customer. Privileges and masks are ignored.
    """
    return _read_with_policy_type(
        policies.FILTER, Dataset(spark, data_dir), table, readers
    )


def governed_customer_read(
    spark: SparkSession,
    data_dir: str,
    readers: Sequence[str] = defaults.CUSTOMER_READERS,
    table: str = defaults.CUSTOMER_TABLE,
) -> DataFrame:
    """Read the customer table as each reader, enforcing privileges, then row filters, then masks.

    One row per reader and visible customer. Denied readers are logged and get no rows; use
    ``customer_access_report`` to distinguish them from readers whose rows are all filtered out.
    """
    return governed_table_read(spark, data_dir, table, readers)


def governed_table_read(
    spark: SparkSession,
    data_dir: str,
    table: str = defaults.SUPPLIER_TABLE,
    readers: Sequence[str] = defaults.CUSTOMER_READERS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Read a table by fully qualified name as each reader, enforcing its grants and policies.

    Data is loaded by unqualified table name from the warehouse or data directory. Denied readers
    are logged and get no rows.
    """
    df, clearances = _load_table_with_clearances(
        Dataset(spark, data_dir), table, readers, warehouse
    )
    return reading.union_reader_views(reading.build_governed_views(df, clearances))


def governed_schema_read(
    spark: SparkSession,
    data_dir: str,
    schema: str = defaults.SALES_SCHEMA,
    tables: Sequence[str] = ORDER_TABLES,
    readers: Sequence[str] = defaults.CUSTOMER_READERS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Report each reader's column visibility across a schema's tables.

    Counts are computed after policies are applied. A denied reader has ``allowed`` set to false and
    no counts, unlike a reader whose rows are all filtered out.
    """

    def build_table_report(table_name: str) -> DataFrame:
        df_and_clearances = _load_table_with_clearances(
            Dataset(spark, data_dir), f"{schema}.{table_name}", readers, warehouse
        )
        visibility = reading.compute_column_visibility(*df_and_clearances)
        return visibility.select(
            "email", lit(table_name).alias("table_name"), *visibility.columns[1:]
        )

    return union_all(run_concurrently(spark, build_table_report, tables))


def apply_policy_functions(
    spark: SparkSession,
    data_dir: str,
    table: str = defaults.INSPECTIONS_TABLE,
    readers: Sequence[str] = (
        defaults.ANALYST,
        defaults.SERVICE_USER,
        defaults.STEWARD,
    ),
    tags: Mapping[str, Mapping] = policy_sets.INSPECTION_TAGS,
    masks: Mapping[str, str] = policy_sets.INSPECTION_MASKS,
    filters: Mapping[str, str] = policy_sets.INSPECTION_FILTERS,
    policy_set: Mapping[str, Mapping] = policy_sets.INSPECTION_POLICIES,
    warehouse: Warehouse | None = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Apply policies with custom mask or filter functions to a table and read it as each reader.

    The functions, tags and policies are added to those in the workspace. One row per reader and
    visible row. Grants are ignored, and the source table is not modified.
    """
    dataset = Dataset(spark, data_dir)
    workspace = workspace or Workspace.scratch(spark)
    df = (warehouse or dataset).table(table.rpartition(".")[2])
    is_new = workspace.find("access_policies") is None
    state = (
        Governance.empty(dataset.table("group_members"))
        if is_new
        else Governance.read(workspace)
    )
    state = policy_sets.protect_table(
        state, table, tags, masks, filters, policy_set, workspace
    )
    rules = policies.get_table_rules(
        state.access_policies, state.asset_tags, table, df.columns
    )
    clearances = look_up_clearances(readers, dataset.table("group_members"), [rules])
    return reading.union_reader_views(
        {clearance.email: clearance.protect(df) for clearance in clearances}
    )


def customer_access_report(
    spark: SparkSession,
    data_dir: str,
    readers: Sequence[str] = defaults.CUSTOMER_READERS,
    table: str = defaults.CUSTOMER_TABLE,
) -> DataFrame:
    """Report whether each reader can access the customer table and how much data is visible."""
    customer, clearances = _load_table_with_clearances(
        Dataset(spark, data_dir), table, readers
    )
    return reading.build_access_report(customer, "c_acctbal", clearances)


def governed_order_summary(
    spark: SparkSession,
    data_dir: str,
    readers: Sequence[str] = (defaults.ANALYST, defaults.SCHEMA_OWNER),
    table: str = defaults.CUSTOMER_TABLE,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Write an order summary for each reader using only the customers visible to them.

    Policies apply before joins and aggregations, so filtered customers are excluded and masked
    join keys never match. Returns all readers' summaries.
    """
    dataset = Dataset(spark, data_dir)
    sales = Sales.read(dataset)
    clearances = Governance.read(dataset).clearances(
        table, sales.customer.columns, readers
    )
    workspace = workspace or Workspace.scratch(spark)
    summaries = reading.store_governed_summaries(sales, clearances, workspace)
    return cast_decimals_to_double(reading.union_reader_views(summaries))


def access_control_rollout(
    spark: SparkSession,
    data_dir: str,
    group: str = defaults.ALL_USERS_GROUP,
    table: str = defaults.CUSTOMER_TABLE,
    as_of: date = defaults.REPORT_DATE,
) -> DataFrame:
    """Simulate an access control rollout on the customer table and report visibility per stage.

    This is a dry run that modifies no stored tables. The stages are granted, tagged, masked,
    filtered, dropped and revoked; each produces one row per user with the visible customer count
    and maximum visible balance.
    """
    customer, members = Dataset(spark, data_dir).tables("customer", "group_members")
    initial_state = Governance.empty(members).register_table(table, customer.schema)
    stages = rollout.build_standard_stages(
        initial_state, table, group, datetime.combine(as_of, time.min)
    )
    return rollout.compute_rollout_effects(customer, members, table, stages)


def confidential_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users with table access and with unmasked access for each confidential column.

    Administrators are counted separately. ``exposed_count`` is the number of other readers to whom
    no mask on the column applies.
    """
    return exposure.confidential_exposure(Governance.read(Dataset(spark, data_dir)))


def reads_without_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find read attempts made while the user had no active SELECT grant.

    One row per user and registered table. A read is authorized by table ownership or by a direct
    or inherited SELECT grant active at the time; USE privileges are ignored.
    """
    inputs = Dataset(spark, data_dir).tables(
        "audit_log", "grant_log", "group_members", "catalog_tables"
    )
    return reviews.find_reads_without_grant(*inputs)


def unused_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active but unused SELECT grants as candidates for revocation.

    A grant counts as used if its principal, or a member of that group, has read within its
    securable since it was last granted.
    """
    inputs = Dataset(spark, data_dir).tables("grant_log", "group_members", "audit_log")
    return reviews.find_unused_grants(*inputs)


def _load_table_with_clearances(
    dataset: Dataset,
    table: str,
    readers: Sequence[str],
    warehouse: Warehouse | None = None,
) -> tuple[DataFrame, list[Clearance]]:
    """Return a table's raw DataFrame and each reader's clearance for it."""
    df = (warehouse or dataset).table(table.rpartition(".")[2])
    return df, Governance.read(dataset).clearances(table, df.columns, readers)


def _read_with_policy_type(
    policy_type: str, dataset: Dataset, table: str, readers: Sequence[str]
) -> DataFrame:
    """Read a table as each reader, applying only one policy type and ignoring privileges."""
    df, members, tags, all_policies = dataset.tables(
        table.rpartition(".")[2], "group_members", "asset_tags", "access_policies"
    )
    matching_policies = filter_by_values(all_policies, policy_type=policy_type)
    rules = policies.get_table_rules(matching_policies, tags, table, df.columns)
    clearances = look_up_clearances(readers, members, [rules])
    return reading.union_reader_views(
        {clearance.email: clearance.protect(df) for clearance in clearances}
    )
