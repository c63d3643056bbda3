"""Order data model: table names, key constraints, and table and column comments."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from lakesteward.operators.constraints import ForeignKey
from lakesteward.sources.dataset import TableSource

MASTER_TABLES = ("region", "nation", "supplier", "part", "customer")
ORDER_TABLES = (*MASTER_TABLES, "orders", "lineitem")

PRIMARY_KEYS = {
    "region": ("r_regionkey",),
    "nation": ("n_nationkey",),
    "supplier": ("s_suppkey",),
    "part": ("p_partkey",),
    "customer": ("c_custkey",),
    "orders": ("o_orderkey",),
    "lineitem": ("l_orderkey", "l_linenumber"),
}

FOREIGN_KEYS = (
    ForeignKey("nation", "n_regionkey", "region", "r_regionkey"),
    ForeignKey("customer", "c_nationkey", "nation", "n_nationkey"),
    ForeignKey("supplier", "s_nationkey", "nation", "n_nationkey"),
    ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("lineitem", "l_partkey", "part", "p_partkey"),
    ForeignKey("lineitem", "l_suppkey", "supplier", "s_suppkey"),
)

TABLE_COMMENTS = {
    "region": "World regions into which nations are grouped",
    "nation": "Nations in which customers and suppliers are based",
    "supplier": "Companies that deliver parts",
    "part": "Parts that can be ordered",
    "customer": "Customers, each in one market segment",
    "orders": "One row for each order that a customer placed",
    "lineitem": "The lines of each order: which part, from whom, how many and at what price",
}

COLUMN_COMMENTS = {
    "o_orderkey": "Identifies the order",
    "o_custkey": "The customer who placed the order",
    "o_totalprice": "Value of the whole order",
    "o_orderstatus": "O for open, F for fulfilled, P for in progress",
    "l_orderkey": "The order that the line belongs to",
    "l_partkey": "The part ordered",
    "l_suppkey": "The supplier who delivers the part",
    "l_quantity": "Units ordered",
    "l_discount": "Share taken off the price, from 0 to 0.1",
    "c_mktsegment": "Market segment; decides which sales team may see the customer",
    "c_acctbal": "Balance of the customer's account; confidential",
    "s_acctbal": "Balance of the supplier's account; confidential",
}


class Sales(NamedTuple):
    """The four source tables for the customer summary."""

    orders: DataFrame
    customer: DataFrame
    nation: DataFrame
    lineitem: DataFrame

    @classmethod
    def read(cls, source: TableSource) -> "Sales":
        """Read the four tables by field name from a dataset, workspace or warehouse."""
        return cls(*(source.table(name) for name in cls._fields))
