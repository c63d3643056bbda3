"""Tests for grants, access policies and access reviews. All users are fictional."""

from decimal import Decimal

import pytest

from lakesteward.plans.access import jobs, protections
from lakesteward.plans.access.clearances import AccessDenied
from lakesteward.plans.access.governance import Governance, Policy, TagValueNotAllowed
from lakesteward.plans.access.policies import FILTER, MASK
from lakesteward.plans.sharing.entitlements import build_share_entitlements
from lakesteward.sources.dataset import create_literal_df
from tests.support import (
    make_audit_event,
    make_catalog_entry,
    grant_log,
    march,
    collect_sorted_rows,
    tag,
)

SCHEMA = "main.sales_hub"
TABLE = "main.sales_hub.customer"
NOW = march(1)

CUSTOMERS = [("AUTOMOBILE", 1.0), ("BUILDING", 2.0), ("FURNITURE", 3.0), (None, 4.0)]
MEMBERS = [
    *((user, "staff") for user in ("admin", "cars", "both", "owner", "mimic")),
    ("admin", "data_governance_admins"),
    ("cars", "sales_automobile"),
    ("both", "sales_automobile"),
    ("both", "sales_building"),
    ("mimic", "Admins"),
]
MASK_POLICY = Policy(
    "mask", SCHEMA, MASK, "sensitivity", "confidential", ["staff"], ["both"]
)
FILTER_POLICY = Policy("filter", "main", FILTER, "domain", "sales", ["staff"])


@pytest.fixture(scope="module")
def customers(spark):
    return create_literal_df(spark, CUSTOMERS, "segment string, balance double")


@pytest.fixture(scope="module")
def registered(spark, customers) -> Governance:
    members = create_literal_df(spark, MEMBERS, "email string, group_name string")
    return Governance.empty(members).register_table(
        TABLE, customers.schema, owner="owner"
    )


@pytest.fixture(scope="module")
def protected(registered) -> Governance:
    return (
        registered.grant_read("staff", TABLE, NOW)
        .set_tag(TABLE, "balance", "sensitivity", "confidential")
        .set_tag(TABLE, "segment", "domain", "sales")
        .create_policy(MASK_POLICY)
        .create_policy(FILTER_POLICY)
    )


@pytest.mark.parametrize(
    "take_away",
    [
        lambda state: state.revoke("guests", "SELECT", "TABLE", TABLE, NOW),
        lambda state: state.revoke_all("guests", "SCHEMA", SCHEMA, NOW),
        lambda state: state.drop_group("guests"),
    ],
)
def test_denies_access_when_any_prerequisite_is_removed(
    registered, customers, take_away
):
    granted = registered.add_member("cars", "guests").grant_read("guests", TABLE, NOW)
    assert collect_sorted_rows(granted.read_as("cars", TABLE, customers)) == CUSTOMERS
    with pytest.raises(AccessDenied):
        take_away(granted).read_as("cars", TABLE, customers)


def test_applies_row_filters_and_column_masks_per_user(protected, customers):
    expected = {
        "admin": CUSTOMERS,
        "cars": [("AUTOMOBILE", None)],
        "both": CUSTOMERS[:2],
        "owner": [],
        "mimic": [],
    }
    clearances = protected.clearances(TABLE, customers.columns, list(expected))
    assert {
        c.email: collect_sorted_rows(c.read(customers)) for c in clearances
    } == expected


def test_applies_row_filter_before_column_mask(protected, customers):
    state = protected.set_tag(TABLE, "segment", "sensitivity", "confidential")
    assert collect_sorted_rows(state.read_as("cars", TABLE, customers)) == [
        (None, None)
    ]


def test_protection_requires_both_policy_and_column_tag(protected, customers):
    state = (
        protected.drop_policy("filter", "main")
        .unset_tag(TABLE, "balance", "sensitivity")
        .set_tag(TABLE, None, "sensitivity", "confidential")
    )
    assert collect_sorted_rows(state.read_as("mimic", TABLE, customers)) == CUSTOMERS
    assert state.asset_tags.count() == 2


def test_governed_tags_accept_only_allowed_values(registered):
    registered.set_tag(TABLE, None, "Sensitivity", "anything")
    with pytest.raises(TagValueNotAllowed):
        registered.set_tag(TABLE, None, "sensitivity", "Confidential")
    with pytest.raises(TagValueNotAllowed):
        registered.create_policy(
            Policy("free", SCHEMA, MASK, "note", "anything", ["staff"])
        )


def test_tag_definitions_can_be_updated_and_persisted(registered, workspace):
    updated = registered.define_tag("note", ["a"], "Mine").define_tag("note", ["b"])
    stored = updated.drop_tag("layer", NOW).drop_tag("unknown", NOW).store(workspace)
    assert stored.tag_definitions["note"] == ("Mine", ["a"])
    stored.set_tag(TABLE, None, "layer", "anything")
    stored.create_policy(Policy("own", SCHEMA, MASK, "note", "a", ["staff"]))
    with pytest.raises(TagValueNotAllowed):
        stored.alter_tag("note", ["b"]).set_tag(TABLE, None, "note", "a")


def test_store_can_overwrite_its_source_tables(registered, workspace):
    stored = (
        registered.share_table("north", TABLE)
        .share_table("south", TABLE)
        .grant("partner", "SELECT", "SHARE", "north", NOW)
        .store(workspace)
    )
    stored = stored.drop_share("south").certify(TABLE).store(workspace)
    entitlements = build_share_entitlements(stored.catalog_tables, stored.grant_log)
    assert collect_sorted_rows(entitlements) == [("north", TABLE, "partner", NOW)]
    assert collect_sorted_rows(stored.catalog_tables, "certified") == [(True,)]


def test_stored_mask_and_filter_functions_are_callable_from_sql(spark, workspace):
    mask_fn = protections.create_mask_function(spark, workspace)
    filter_fn = protections.create_filter_function(spark, workspace)
    result = spark.sql(
        f"""SELECT name, {mask_fn}(1.5, array(name)), {filter_fn}('BUILDING', array(name)),
                   {filter_fn}(NULL, array(name))
            FROM VALUES ('admins'), ('other'), ('sales_building') AS readers (name)"""
    )
    assert collect_sorted_rows(result) == [
        ("admins", Decimal("1.5"), True, True),
        ("other", None, False, False),
        ("sales_building", None, True, False),
    ]


def test_report_distinguishes_denied_access_from_empty_result(spark, tables, workspace):
    data_dir = tables(
        customer=[(1, "Ann", 0, 1.0, "FURNITURE")],
        group_members=MEMBERS,
        catalog_tables=[make_catalog_entry(TABLE, catalog_owner="owner")],
        asset_tags=[tag(TABLE, "c_mktsegment", "domain", "sales")],
        access_policies=[(1, "filter", TABLE, FILTER, "domain", "sales", ["staff"])],
    )
    readers = ["cars", "owner"]
    report = jobs.customer_access_report(spark, data_dir, readers)
    assert collect_sorted_rows(report, "email", "outcome", "row_count") == [
        ("cars", "denied", None),
        ("owner", "allowed", 0),
    ]
    assert jobs.governed_order_summary(
        spark, data_dir, readers, workspace=workspace
    ).isEmpty()
    assert len(spark.catalog.listTables(workspace.schema)) == 2


def test_revoke_affects_one_securable_and_later_grant_restores_privilege(spark, tables):
    log = grant_log(
        ("GRANT", "staff", "SELECT", "TABLE", TABLE),
        ("GRANT", "staff", "SELECT", "SCHEMA", SCHEMA),
        ("GRANT", "staff", "USE SCHEMA", "SCHEMA", SCHEMA),
        ("REVOKE ALL", "staff", "ignored", "SCHEMA", SCHEMA),
        ("GRANT", "staff", "USE SCHEMA", "SCHEMA", SCHEMA),
        ("REVOKE", "staff", None, "TABLE", TABLE),
    )
    result = jobs.current_grants(spark, tables(grant_log=log[::-1] * 2))
    assert collect_sorted_rows(result, "privilege", "securable", "seq") == [
        ("SELECT", TABLE, 1),
        ("USE SCHEMA", SCHEMA, 5),
    ]


def test_required_privileges_can_come_from_different_principals(
    spark, tables, any_skew
):
    data_dir = tables(
        group_members=MEMBERS,
        catalog_tables=[
            make_catalog_entry(TABLE, table_owner="owner", schema_owner="admin")
        ],
        grant_log=grant_log(
            ("GRANT", "staff", "USE CATALOG", "CATALOG", "main"),
            ("GRANT", "sales_automobile", "SELECT", "SCHEMA", SCHEMA),
            ("GRANT", "sales_building", "USE SCHEMA", "SCHEMA", SCHEMA),
        ),
    )
    allowed = jobs.effective_table_access(spark, data_dir)
    assert collect_sorted_rows(allowed) == [
        ("admin", TABLE, True),
        ("both", TABLE, False),
    ]
    blocked = jobs.blocked_table_access(spark, data_dir)
    assert collect_sorted_rows(blocked, "email", "lacking") == [
        ("cars", "USE SCHEMA"),
        ("owner", "USE SCHEMA"),
    ]


def test_provisioning_grants_all_missing_privileges(spark, tables):
    log = grant_log(
        ("GRANT", "team_a", "USE CATALOG", "CATALOG", "main"),
        ("REVOKE ALL", "team_b", None, "CATALOG", "main"),
    )
    data_dir = tables(
        group_members=[("ann", "team_a"), ("bo", "team_b")], grant_log=log
    )
    new_grants = collect_sorted_rows(jobs.provision_team_grants(spark, data_dir))
    assert len(new_grants) == 8 + 9
    assert jobs.missing_privileges(spark, tables(grant_log=log + new_grants)).isEmpty()


def test_reads_are_checked_against_grants_as_of_event_time(spark, tables, any_skew):
    days = (0.5, 1, 2, 2.5, 3, 4)
    operations = ("GRANT", "REVOKE", "GRANT")
    reads = [
        make_audit_event(event_id, march(day), user, full_name_arg=TABLE)
        for event_id, (user, day) in enumerate(
            [("owner", 2), *(("cars", day) for day in days)]
        )
    ]
    data_dir = tables(
        group_members=MEMBERS,
        catalog_tables=[make_catalog_entry(TABLE, table_owner="owner")],
        grant_log=grant_log(
            *((op, "staff", "SELECT", "SCHEMA", SCHEMA) for op in operations)
        ),
        audit_log=reads * 2,
    )
    result = jobs.reads_without_grant(spark, data_dir)
    assert collect_sorted_rows(result) == [("cars", TABLE, 3, march(0.5), march(2.5))]


def test_grant_is_unused_without_subsequent_read_in_its_scope(spark, tables):
    securables = [("SCHEMA", "main.sales"), ("CATALOG", "main"), ("TABLE", TABLE)]
    data_dir = tables(
        group_members=MEMBERS,
        grant_log=grant_log(
            *(("GRANT", "staff", "SELECT", *securable) for securable in securables)
        ),
        audit_log=[make_audit_event(1, march(2), "cars", full_name_arg=TABLE)],
    )
    assert collect_sorted_rows(jobs.unused_grants(spark, data_dir), "securable") == [
        ("main.sales",),
        (TABLE,),
    ]
