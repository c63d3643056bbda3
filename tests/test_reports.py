"""Usage, lineage and quality reports, compared with manually computed results."""

from lakesteward.plans.audit import jobs as audit
from lakesteward.plans.catalog import jobs as catalog
from lakesteward.plans.lineage import jobs as lineage
from lakesteward.plans.quality import jobs as quality
from tests.support import (
    make_audit_event,
    make_catalog_entry,
    march,
    collect_sorted_rows,
)


def make_query_event(event_id: int, email: str | None, **request_params) -> tuple:
    return make_audit_event(
        event_id, march(1), email, "submitQuery", table_full_name="t", **request_params
    )


def test_frequent_table_users(spark, tables):
    users = ["di", "di", "bo", "cy", "Zed", None, None, None]
    events = [
        make_audit_event(n, march(1 + n), user, full_name_arg="t")
        for n, user in enumerate(users)
    ]
    assert collect_sorted_rows(
        audit.frequent_table_users(spark, tables(audit_log=events + events[3:4] * 5))
    ) == [
        ("t", 1, "di", 2, march(2)),
        ("t", 2, "Zed", 1, march(5)),
        ("t", 3, "bo", 1, march(3)),
    ]


def test_frequent_table_queries(spark, tables):
    queries = [
        ("ann", " SELECT\t\n1"),
        (None, "select 1 "),
        ("ann", "É"),
        ("bo", "é"),
        ("bo", " "),
    ]
    events = [
        make_query_event(n, user, statement_text=text)
        for n, (user, text) in enumerate(queries)
    ]
    assert collect_sorted_rows(
        audit.frequent_table_queries(spark, tables(audit_log=events * 2))
    ) == [
        ("t", 1, "select 1", 2, 1),
        ("t", 2, "É", 1, 1),
        ("t", 3, "é", 1, 1),
    ]


def test_frequent_join_columns(spark, tables):
    column_lists = ["z, z,,b", " z ,B,c", None]
    events = [
        make_query_event(n, None, join_columns=columns)
        for n, columns in enumerate(column_lists)
    ]
    assert collect_sorted_rows(
        audit.frequent_join_columns(spark, tables(audit_log=events * 2))
    ) == [
        ("t", 1, "z", 2),
        ("t", 2, "B", 1),
        ("t", 3, "b", 1),
    ]


def test_unused_tables(spark, tables):
    data_dir = tables(
        catalog_tables=[
            *(
                make_catalog_entry(f"a.b.{name}")
                for name in ("old", "read", "fed", "looped")
            ),
            make_catalog_entry("a.b.shared", share_names=["north"]),
            make_catalog_entry("a.b.unshared", share_names=[None]),
        ],
        audit_log=[
            make_audit_event(1, march(23, -1), None, "login", table_full_name="a.b.old")
        ]
        * 2
        + [make_audit_event(2, march(23), "ann", full_name_arg="a.b.read")],
        lineage_log=[
            ("a.b.fed", None, march(25)),
            ("a.b.looped", "a.b.looped", march(25)),
        ],
    )
    assert collect_sorted_rows(
        catalog.unused_tables(spark, data_dir), "table_full_name", "last_used"
    ) == [
        ("a.b.looped", None),
        ("a.b.old", march(23, -1)),
        ("a.b.unshared", None),
    ]


def test_locate_source_schemas(spark, tables):
    table_names = [
        "lake.a.t",
        "lake.x_factory_master.t",
        "db.pg_x.sensor_readings",
        "db.Z.t",
    ]
    table_names += ["db.pgx.sensor_readings", "db.pgx.t", "bare.information_schema.t"]
    entries = [make_catalog_entry(name, table_type="FOREIGN") for name in table_names]
    data_dir = tables(
        catalog_tables=[*entries, make_catalog_entry("main.a.sensor_readings")]
    )
    assert collect_sorted_rows(catalog.locate_source_schemas(spark, data_dir)) == [
        ("bare", "information_schema", "public"),
        ("db", "Z", "pgx"),
        ("lake", "x_factory_master", "a"),
    ]


def test_trace_column_sources(spark, tables):
    edges = [
        ("mid", "a.b.top", "m", "x"),
        ("a.b.top", "mid", "x", "m"),
        ("raw", "mid", "r", "m"),
        ("raw", "raw", "r", "r"),
        ("other", "mid", None, None),
    ]
    data_dir = tables(
        catalog_tables=[make_catalog_entry("a.b.top", certified=True)],
        lineage_log=[(*edge[:2], march(1), *edge[2:]) for edge in edges * 2],
    )
    assert collect_sorted_rows(lineage.trace_column_sources(spark, data_dir)) == [
        ("a.b.top", "x", "mid", "m", 1, False),
        ("a.b.top", "x", "raw", "r", 2, True),
    ]


def test_check_value_rules(spark, tables):
    data_dir = tables(
        orders=[(1, 1, status) for status in ("O", "o", "o", None)],
        lineitem=[
            {"l_discount": discount}
            for discount in (0.0, 0.1, 0.11, float("nan"), None)
        ],
        production_events=[(1, 1, "start", march(1), 0), (2, 1, "Stop", march(1), 5)],
        quality_inspections=[
            (1, 1, "Ann", march(1), "pass", defects) for defects in (0, 2, None)
        ],
    )
    assert collect_sorted_rows(
        quality.check_value_rules(spark, data_dir).drop("table_name")
    ) == [
        ("discount_range", 5, 2, False),
        ("event_type", 2, 1, False),
        ("inspection_result", 3, 0, True),
        ("instant_duration", 2, 1, False),
        ("order_status", 4, 2, False),
        ("pass_defects", 3, 1, False),
        ("reading_status", 0, 0, True),
    ]
