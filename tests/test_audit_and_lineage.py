"""Test audit and lineage jobs on small handwritten datasets. All users are fictional."""

from datetime import date
from itertools import product
from unittest.mock import Mock

import pytest

from lakesteward import defaults
from lakesteward.operators import traversal
from lakesteward.plans.audit import jobs as audit
from lakesteward.plans.lineage import jobs as lineage
from tests.support import (
    assert_estimates_within_tolerance,
    make_audit_event,
    make_catalog_entry,
    march,
    collect_sorted_rows,
    sample_dir,
    tag,
)


def test_one_day_lookback_includes_previous_date_and_has_no_upper_bound(spark, tables):
    events = [
        make_audit_event(day, march(day), "ann", b="2", a=None)
        for day in (8, 9, 10, 11)
    ]
    result_df = audit.recent_user_actions(
        spark, tables(audit_log=events), "ann", date(2025, 3, 10)
    )
    assert [
        (row.rank, row.event_id, row.request_params) for row in result_df.collect()
    ] == [(rank, day, "a=;b=2") for rank, day in enumerate((11, 10, 9), start=1)]


def test_prefix_matches_similar_schemas_unless_exact_schema_is_set(spark, tables):
    names = [
        "main.sales1hub.t",
        "main.sales_hub.t",
        "main.sales_hub2.t",
        "MAIN.sales_hub.t",
    ]
    events = [
        make_audit_event(0, march(30), None, full_name_arg=name) for name in names
    ]
    for exact_schema, expected in ((False, names[:3]), (True, names[1:2])):
        result_df = audit.table_access_counts(
            spark, tables(audit_log=events), exact_schema=exact_schema
        )
        assert [row.object for row in result_df.collect()] == expected


def test_sensitive_read_is_counted_once_for_table_with_multiple_tags(spark, tables):
    data_dir = tables(
        asset_tags=[
            tag("a.b.c", column, "sensitivity", "confidential")
            for column in (None, "x")
        ],
        audit_log=[
            make_audit_event(1, march(1), "ann", full_name_arg="a.b.c"),
            make_audit_event(2, march(1), None, full_name_arg="a.b.c"),
            make_audit_event(3, march(1), "ann", full_name_arg="a.b.open"),
            make_audit_event(4, march(1), "ann", "createShare"),
        ],
    )
    assert collect_sorted_rows(
        audit.audit_signals(spark, data_dir, threshold=1).drop("event_date")
    ) == [
        ("sensitive_read", 2, 1, True),
        ("share_created", 1, 1, False),
    ]


def test_unusual_access_days_use_per_user_baseline(spark, tables):
    daily_counts = [
        ("ann", 1, 1),
        ("ann", 2, 2),
        ("ann", 3, 3),
        ("ann", 4, 10),
        ("bo", 1, 50),
    ]
    reads = [
        (user, day, str(table))
        for user, day, count in daily_counts
        for table in range(count)
    ]
    events = [
        make_audit_event(event_id, march(day), user, full_name_arg=table)
        for event_id, (user, day, table) in enumerate(reads)
    ]
    result_df = audit.unusual_access_days(spark, tables(audit_log=events))
    assert collect_sorted_rows(result_df) == [("ann", date(2025, 3, 4), 10, 2.5)]


def test_audience_estimates_are_within_tolerance(spark, awkward_dir):
    exact_sql = """
        SELECT request_params['full_name_arg'] AS name, count(*),
               count(DISTINCT user_identity.email),
               count(DISTINCT user_identity.email) FILTER (event_date >= '2025-03-23')
        FROM audit_log WHERE action_name = 'getTable' AND name IS NOT NULL GROUP BY ALL"""
    for data_dir in (awkward_dir, sample_dir("sf0.1")):
        assert_estimates_within_tolerance(
            audit.approx_table_audience(spark, data_dir), exact_sql, data_dir
        )


def test_traces_upstream_and_downstream_lineage_of_order_summary(spark, tables):
    summary = defaults.ORDER_SUMMARY_TABLE
    view = "main.sales_hub.segment_view"
    sources = [
        f"main.sales_hub.{name}"
        for name in ("customer", "lineitem", "nation", "orders")
    ]
    data_dir = tables(
        catalog_tables=[make_catalog_entry(summary, certified=True)],
        lineage_log=[*product(sources, [summary]), (summary, view), (None, sources[0])]
        * 2,
    )
    upstream_df = lineage.trace_upstream_tables(spark, data_dir)
    assert collect_sorted_rows(upstream_df) == [
        (summary, source, 1, True) for source in sources
    ]
    impact_df = lineage.trace_downstream_impact(spark, data_dir, sources[0])
    assert collect_sorted_rows(impact_df) == [
        (summary, 1, "nobody", 0),
        (view, 2, None, 0),
    ]


def test_confidential_tags_propagate_only_through_column_lineage(spark, tables):
    edges = [("a.a.a", "pay", "b.b.b", "sum"), ("b.b.b", "sum", "c.c.c", "mean")]
    edges += [("a.a.a", None, "d.d.d", None), ("a.a.a", "id", "d.d.d", "id")]
    data_dir = tables(
        lineage_log=[
            (source, target, march(1), source_col, target_col)
            for source, source_col, target, target_col in edges
        ],
        asset_tags=[
            tag("a.a.a", "pay", "sensitivity", "confidential"),
            tag("b.b.b", "sum", "sensitivity", "public"),
        ],
        catalog_tables=[make_catalog_entry("c.c.c", share_names=["north"])],
    )
    assert collect_sorted_rows(
        lineage.propagate_confidential_tags(spark, data_dir)
    ) == [
        ("b.b.b", "sum", 1, "a.a.a", "pay", "public", False),
        ("c.c.c", "mean", 2, "a.a.a", "pay", None, True),
    ]


@pytest.mark.parametrize(
    ("job", "arguments", "expected"),
    [
        (
            lineage.propagate_confidential_tags,
            [],
            [
                ("b.b.b", "sum", 1, "a.a.a", "pay", None, False),
                ("c.c.c", "mean", 2, "a.a.a", "pay", None, False),
            ],
        ),
        (
            lineage.trace_column_impact,
            ["a.a.a"],
            [("pay", "b.b.b", "sum", 1, None), ("pay", "c.c.c", "mean", 2, "nobody")],
        ),
        (
            lineage.trace_column_sources,
            [],
            [
                ("c.c.c", "mean", "a.a.a", "pay", 2, True),
                ("c.c.c", "mean", "b.b.b", "sum", 1, False),
            ],
        ),
    ],
    ids=["confidential", "impact", "sources"],
)
def test_column_traversal_prunes_unrelated_edges(
    spark, tables, monkeypatch, job, arguments, expected
):
    edges = [("a.a.a", "pay", "b.b.b", "sum"), ("b.b.b", "sum", "c.c.c", "mean")] * 2
    edges += [
        (f"d.d.t{n}", name, f"d.d.t{n + 1}", name)
        for n, name in product(range(3), "xyz")
    ]
    data_dir = tables(
        lineage_log=[
            (source, target, march(1), source_col, target_col)
            for source, source_col, target, target_col in edges
        ],
        asset_tags=[tag("a.a.a", "pay", "sensitivity", "confidential")],
        catalog_tables=[make_catalog_entry("c.c.c", certified=True)],
    )
    steps_spy = Mock(wraps=traversal._steps)
    monkeypatch.setattr(traversal, "_steps", steps_spy)
    assert collect_sorted_rows(job(spark, data_dir, *arguments)) == expected
    assert [call.args[0].count() for call in steps_spy.call_args_list] == [2]
