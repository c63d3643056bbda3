"""Data sharing jobs over a directory of tables. Output goes to a scratch workspace by default."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakesteward import defaults
from lakesteward.functions.numbers import cast_decimals_to_double
from lakesteward.plans.orders.model import ORDER_TABLES, Sales
from lakesteward.plans.orders.summary import SUMMARY_TABLE, build_order_summary
from lakesteward.plans.sharing import entitlements
from lakesteward.plans.sharing.delivery import Outbox
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.workspace import Workspace

_GOVERNANCE = ("catalog_tables", "grant_log", "access_policies", "asset_tags")


def share_entitlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables in each share and the recipients who currently have read access.

    Returns one row per share, table and recipient. The recipient is null if the share has none.
    """
    tables, grant_log = Dataset(spark, data_dir).tables("catalog_tables", "grant_log")
    return entitlements.build_share_entitlements(tables, grant_log)


def shared_confidential_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find external recipients with access to tables that have confidential columns.

    Returns one row per share, recipient and table. A table that isn't protected by a policy would
    be exported in full.
    """
    return entitlements.get_confidential_entitlements(
        *Dataset(spark, data_dir).tables(*_GOVERNANCE)
    )


def export_recipient_share(
    spark: SparkSession,
    data_dir: str,
    recipient: str = defaults.RECIPIENT,
    sales_schema: str = defaults.SALES_SCHEMA,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Export a recipient's shared tables as snapshots, excluding those with a mask or row filter.

    Returns the manifest, which marks each shared table as ``exported``, ``refused`` or ``no_data``.
    Only the order tables and their summary in ``sales_schema`` have data. Each delivery fully
    replaces the previous one.
    """
    dataset = Dataset(spark, data_dir)
    governance_tables = dataset.tables(*_GOVERNANCE)

    def load_summary() -> DataFrame:
        return cast_decimals_to_double(build_order_summary(Sales.read(dataset)))

    loaders = {
        f"{sales_schema}.{name}": partial(dataset.table, name) for name in ORDER_TABLES
    }
    loaders[f"{sales_schema}.{SUMMARY_TABLE}"] = load_summary
    outbox = Outbox(workspace or Workspace.scratch(spark), recipient)
    return outbox.deliver(
        entitlements.get_recipient_tables(*governance_tables, recipient), loaders
    )
