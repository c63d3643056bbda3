"""DuckDB reference queries for the order jobs, using their default parameters."""

from lakesteward.plans.orders.model import PRIMARY_KEYS


def _cast_money_sql(column: str) -> str:
    return f"TRY_CAST({column}::VARCHAR AS DECIMAL(18, 2))::DECIMAL(19, 2)"


_JOINED_LINE_ITEMS = """
    lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN nation ON n_nationkey = c_nationkey"""

EXACT_SUMMARY = f"""
    SELECT c_custkey, c_name, c_mktsegment, n_name AS nation,
           count(DISTINCT o_orderkey) AS order_count,
           round(sum({_cast_money_sql("l_extendedprice")} * (1 - {_cast_money_sql("l_discount")})), 2) AS net_revenue,
           sum({_cast_money_sql("l_quantity")}) AS total_quantity,
           count(DISTINCT l_suppkey) AS distinct_suppliers,
           count(DISTINCT l_partkey) AS distinct_parts
    FROM {_JOINED_LINE_ITEMS}
    GROUP BY ALL"""

_WORKING_SET = {
    **{name: name for name in PRIMARY_KEYS},
    "orders": "kept_orders",
    "lineitem": "lineitem SEMI JOIN kept_orders ON o_orderkey = l_orderkey",
}

INGEST_ORDER_TABLES_SQL = (
    "WITH kept_orders AS (FROM orders ORDER BY o_orderkey LIMIT 5000) "
    + " UNION ALL ".join(f"""SELECT '{name}' AS table_name, count(*) AS row_count,
                   count(DISTINCT {key[0]}) AS distinct_keys,
                   min({key[0]})::BIGINT AS min_key, max({key[0]})::BIGINT AS max_key
            FROM {_WORKING_SET[name]}""" for name, key in PRIMARY_KEYS.items())
)

ORDER_ANALYSIS_SUMMARY_SQL = f"""
    SELECT * REPLACE (net_revenue::DOUBLE AS net_revenue, total_quantity::DOUBLE AS total_quantity)
    FROM ({EXACT_SUMMARY})"""

ORDER_LINES_SQL = f"""
    SELECT lineitem.* EXCLUDE (l_orderkey), orders.* EXCLUDE (o_custkey),
           c_custkey, c_name, c_mktsegment, n_name AS nation
    FROM {_JOINED_LINE_ITEMS}"""

SEGMENT_REVENUE_VIEW_SQL = f"""
    SELECT c_mktsegment, count(*) AS customers, sum(order_count)::BIGINT AS orders,
           sum(s.net_revenue)::DOUBLE AS net_revenue, sum(total_quantity)::DOUBLE AS quantity,
           row_number() OVER (ORDER BY sum(s.net_revenue) DESC, c_mktsegment) AS rank
    FROM ({EXACT_SUMMARY}) s
    GROUP BY c_mktsegment"""

SEGMENT_NET_REVENUE_SQL = f"""
    SELECT c_mktsegment, net_revenue, rank FROM ({SEGMENT_REVENUE_VIEW_SQL})"""

TOP_CUSTOMERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY net_revenue DESC, c_custkey) AS rank, *
    FROM ({ORDER_ANALYSIS_SUMMARY_SQL})
    QUALIFY rank <= 10"""

TOP_CUSTOMER_NAMES_SQL = f"""
    SELECT rank, c_name, c_mktsegment, net_revenue FROM ({TOP_CUSTOMERS_SQL}) WHERE rank <= 5"""

ORDER_ANALYTICS_RUN_SQL = f"""
    SELECT 'top_customer_names' AS question, * FROM ({TOP_CUSTOMER_NAMES_SQL})
    UNION ALL BY NAME
    SELECT 'segment_net_revenue' AS question, * FROM ({SEGMENT_NET_REVENUE_SQL})"""

REFRESH_ORDER_SUMMARY_SQL = f"""
    WITH ages AS (
        SELECT o_custkey AS c_custkey, coalesce(o_orderdate >= '2000-07-01', false) AS is_new
        FROM orders SEMI JOIN lineitem ON l_orderkey = o_orderkey),
    changes AS (
        SELECT c_custkey,
               CASE WHEN bool_and(is_new) THEN 'inserted'
                    WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
        FROM ages GROUP BY c_custkey)
    FROM ({ORDER_ANALYSIS_SUMMARY_SQL}) JOIN changes USING (c_custkey)"""

CUSTOMERS_BY_SEGMENT_SQL = """
    SELECT c_mktsegment, count(*) AS customers,
           row_number() OVER (ORDER BY count(*) DESC, c_mktsegment) AS rank
    FROM customer GROUP BY c_mktsegment"""

# Adding 0 prevents DuckDB from reading the maximum from file statistics, which exclude NaN.
TABLE_TOTALS_SQL = (
    "SELECT count(*) AS row_count, max(c_acctbal + 0) AS max_value FROM customer"
)

SEGMENT_ORDER_COUNT_SQL = f"""
    SELECT 'AUTOMOBILE' AS c_mktsegment, coalesce(sum(s.order_count), 0)::BIGINT AS order_count
    FROM ({EXACT_SUMMARY}) s WHERE s.c_mktsegment = 'AUTOMOBILE'"""

MOST_ORDERED_PARTS_SQL = f"""
    SELECT row_number() OVER (ORDER BY sum({_cast_money_sql("l_quantity")}) DESC, p_partkey) AS rank,
           p_partkey, p_name, sum({_cast_money_sql("l_quantity")})::DOUBLE AS total_quantity,
           count(*) AS line_count
    FROM lineitem JOIN part ON p_partkey = l_partkey
    GROUP BY p_partkey, p_name
    QUALIFY rank <= 10"""

CUSTOMERS_BY_SUPPLIER_COUNT_SQL = f"""
    SELECT row_number() OVER (ORDER BY distinct_suppliers DESC, c_custkey) AS rank,
           c_custkey, c_name, c_mktsegment, distinct_suppliers
    FROM ({EXACT_SUMMARY})
    QUALIFY rank <= 10"""
