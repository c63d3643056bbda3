"""Test discovery, tagging, cleanup and sharing on small handwritten datasets."""

from pyspark.sql.functions import col

from lakesteward.plans.catalog import jobs
from lakesteward.plans.catalog.tagging import TagStore
from lakesteward.plans.sharing import jobs as sharing
from lakesteward.plans.sharing.delivery import Outbox
from lakesteward.sources.dataset import Dataset
from tests.support import (
    make_audit_event,
    make_catalog_entry,
    grant_log,
    march,
    collect_sorted_rows,
    tag,
)

PART, SUPPLIER, CUSTOMER = (
    f"main.sales_hub.{name}" for name in ("part", "supplier", "customer")
)


def test_directory_sorts_tags_and_supports_filters(spark, tables):
    data_dir = tables(
        catalog_tables=[
            make_catalog_entry(PART, "a"),
            make_catalog_entry("main.other.part"),
        ],
        asset_tags=[
            tag(PART, None, "layer", "master"),
            tag(PART, None, "Note", None),
            tag(PART, "gone", "k", "2"),
            tag(PART, "a", "k", "1"),
        ],
    )
    result_df = jobs.discovery_directory(spark, data_dir, "main", "sales_hub", ["part"])
    assert collect_sorted_rows(
        result_df, "table_tags", "column_tags", "column_count"
    ) == [("Note=;layer=master", "a.k=1;gone.k=2", 1)]


def test_tag_search_is_exact_and_skips_column_tags(spark, tables):
    data_dir = tables(
        catalog_tables=map(make_catalog_entry, (PART, SUPPLIER, CUSTOMER)),
        asset_tags=[
            tag(PART, None, "domain", "procurement"),
            tag(SUPPLIER, None, "domain", "Procurement"),
            tag(CUSTOMER, "c_name", "domain", "procurement"),
        ],
    )
    assert collect_sorted_rows(
        jobs.search_by_tag(spark, data_dir), "table_full_name"
    ) == [(PART,)]
    any_value_df = jobs.search_by_tag(spark, data_dir, value=None)
    assert collect_sorted_rows(any_value_df, "table_full_name") == [
        (PART,),
        (SUPPLIER,),
    ]


def test_name_search_is_literal_and_ignores_ascii_case(spark, tables):
    names = ("a.b.Work_ORDERS", "a.b.workxorders", "a.k_o.other")
    result_df = jobs.search_assets(
        spark, tables(catalog_tables=map(make_catalog_entry, names)), "K_o"
    )
    assert collect_sorted_rows(result_df, "table_full_name") == [(names[0],)]


def test_colliding_namespaces_are_reported(spark, tables, any_skew):
    # Fictional email addresses.
    emails = ["a.b@x", "A-B@y", "a..b", "_a_b@x", "a.b@x", "c@x"]
    result_df = jobs.user_namespaces(
        spark, tables(group_members=[(email, "g") for email in emails])
    )
    assert collect_sorted_rows(result_df.drop("email")) == [("ws_a_b", 4, True)] * 4 + [
        ("ws_c", 1, False)
    ]


def test_tag_store_handles_out_of_order_requests(spark, tables, workspace):
    requests = [
        ("SET", "layer", "analytics"),
        ("UNSET", "layer", None),
        ("SET", "domain", "sales"),
        ("SET", "domain", "sales "),
    ]
    events = [
        make_audit_event(
            event_id,
            march(1),
            "ann",
            "requestTagChange",
            full_name_arg=PART,
            **dict(zip(("operation", "tag_name", "tag_value"), request)),
        )
        for event_id, request in enumerate(requests)
    ]
    tags = [tag(PART, None, "layer", "master"), tag(PART, "a", "note", None)]
    dataset = Dataset(spark, tables(audit_log=events, asset_tags=tags))
    store = TagStore(workspace)
    store.start_from(dataset.table("asset_tags"))
    for batch_event_ids in ([1, 2], [0, 2, 3]):
        store.apply_requests(
            dataset.table("audit_log").filter(col("event_id").isin(batch_event_ids))
        )
    assert collect_sorted_rows(store.current()) == [
        (PART, "a", "note", None, False, None),
        (PART, None, "domain", "sales", True, 2),
    ]
    rejected_df = workspace.table("rejected_tag_requests")
    assert collect_sorted_rows(rejected_df, "event_id", "verdict") == [
        (3, "value_not_allowed")
    ]


def test_teardown_removes_references_first_and_reports_dependents(spark, tables):
    managed_table = "main.ws_ann.own"
    external_table = "main.ws_ann.files"
    data_dir = tables(
        catalog_tables=[
            make_catalog_entry(managed_table, share_names=["north"]),
            make_catalog_entry(external_table, table_type="EXTERNAL"),
            make_catalog_entry("main.wsxann.other"),
        ],
        access_policies=[(7, "mask", "main.ws_ann")],
        grant_log=grant_log(("GRANT", "bo", "SELECT", "TABLE", managed_table)),
        lineage_log=[
            (managed_table, PART),
            (managed_table, PART),
            (managed_table, external_table),
            (external_table, None),
        ],
    )
    assert collect_sorted_rows(
        jobs.teardown_plan(spark, data_dir).drop("schema_full_name")
    ) == [
        (1, "drop policy", "main.ws_ann", "mask (7)", None),
        (2, "revoke", managed_table, "SELECT from bo", None),
        (3, "unshare", managed_table, "north", None),
        (4, "drop table", external_table, "keeps data", 0),
        (4, "drop table", managed_table, "deletes data", 1),
        (5, "drop schema", "main.ws_ann", None, None),
    ]


def test_export_includes_only_shared_unprotected_tables(spark, tables, workspace):
    def export_share(*shared_tables: str) -> list[tuple]:
        data_dir = tables(
            catalog_tables=[
                make_catalog_entry(name, share_names=["north"])
                for name in shared_tables
            ],
            grant_log=grant_log(("GRANT", "partner", "SELECT", "SHARE", "north")),
            asset_tags=[tag(CUSTOMER, "c_acctbal", "sensitivity", "confidential")],
            access_policies=[
                (1, "mask", "main", "MASK", "sensitivity", "confidential", [])
            ],
            part=[(1, "bolt")] * 2,
        )
        manifest_df = sharing.export_recipient_share(
            spark, data_dir, "partner", workspace=workspace
        )
        return collect_sorted_rows(manifest_df)

    outbox = Outbox(workspace, "partner")
    assert export_share(PART, CUSTOMER, "main.x.y") == [
        (CUSTOMER, "refused", None),
        (PART, "exported", 2),
        ("main.x.y", "no_data", None),
    ]
    first_export = outbox.current()
    assert first_export.names() == ["_COMPLETE", PART, "manifest"]
    assert (
        collect_sorted_rows(spark.read.parquet((first_export / PART).uri), "p_name")
        == [("bolt",)] * 2
    )

    assert export_share(SUPPLIER) == [(SUPPLIER, "exported", 0)]
    assert outbox.current().names() == ["_COMPLETE", SUPPLIER, "manifest"]
    assert outbox.superseded() == [first_export]
    assert (
        str(
            first_export.file_system.getFileStatus(
                first_export.hadoop_path
            ).getPermission()
        )
        == "rwx------"
    )
