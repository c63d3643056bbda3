"""Evaluate suggestions against held-out data and answers against reference SQL."""

from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, transform, trim, when

from lakesteward.plans.assist import drafting, jobs
from lakesteward.plans.assist.intents import Refusal, parse_question
from lakesteward.plans.catalog.assets import COLUMN_KEY, explode_columns
from lakesteward.plans.factory import sql as factory_sql
from lakesteward.plans.orders import sql as orders_sql
from lakesteward.sources.dataset import Dataset
from tests.support import (
    area_under_roc,
    make_audit_event,
    make_catalog_entry,
    grant_log,
    march,
    collect_sorted_rows,
    run_sql,
    sample_dir,
    tag,
)


def machines_where(condition: str) -> tuple[str, str]:
    return (
        f"FROM ({factory_sql.MACHINE_HEALTH_SUMMARY_SQL}) WHERE {condition}",
        "error_event_count",
    )


# Map each question to its reference SQL and the column to compare.
CHECKED_QUESTIONS = {
    "What is the revenue of each segment?": (
        orders_sql.SEGMENT_NET_REVENUE_SQL,
        "net_revenue",
    ),
    "Top 5 customers by net revenue": (
        orders_sql.TOP_CUSTOMER_NAMES_SQL,
        "net_revenue",
    ),
    "Which ten parts are ordered most?": (
        orders_sql.MOST_ORDERED_PARTS_SQL,
        "total_quantity",
    ),
    "Which 10 customers buy from the most suppliers?": (
        orders_sql.CUSTOMERS_BY_SUPPLIER_COUNT_SQL,
        "distinct_suppliers",
    ),
    "How many orders has automobile?": (
        orders_sql.SEGMENT_ORDER_COUNT_SQL,
        "order_count",
    ),
    "合格率の低い機械を下位5台": (
        factory_sql.LOWEST_PASS_RATE_SQL,
        "quality_pass_rate_pct",
    ),
    "工場ごとの critical の件数": (factory_sql.CRITICALS_BY_FACTORY_SQL, "criticals"),
    "Which machines have at least 3 errors?": machines_where("error_event_count >= 3"),
    "Which machines have errors?": machines_where("error_event_count > 0"),
    "Which machines have between 2 and 4 errors?": machines_where(
        "error_event_count IN (2, 3, 4)"
    ),
    "How many errors does machine 167 have?": machines_where("machine_id = 167"),
    "top five customers by revenue": (orders_sql.TOP_CUSTOMER_NAMES_SQL, "net_revenue"),
    "Revenue by country": (
        f"""SELECT round(sum(net_revenue), 2) AS revenue
            FROM ({orders_sql.ORDER_ANALYSIS_SUMMARY_SQL}) GROUP BY nation""",
        "revenue",
    ),
    "Which machines have many errors and a low pass rate?": (
        f"""SELECT unnest([error_event_count, quality_pass_rate_pct]) AS figure
            FROM ({factory_sql.AT_RISK_MACHINES_SQL})""",
        "figure",
    ),
    "What is the pass rate of each machine?": (
        factory_sql.MACHINE_HEALTH_SUMMARY_SQL,
        "quality_pass_rate_pct",
    ),
    "Which 10 machines had the longest downtime?": (
        factory_sql.LONGEST_MAINTENANCE_SQL,
        "total_maintenance_minutes",
    ),
}


def test_detects_confidential_columns_in_held_out_tables(spark):
    scored_df = jobs.suggest_confidential_columns(spark, sample_dir("sf0.1"))
    assert (
        area_under_roc(scored_df.filter("held_out AND label IS NOT NULL"), "label")
        >= 0.85
    )


def test_held_out_labels_do_not_influence_scores(spark, tables):
    def compute_scores(held_out_label: str) -> list[tuple]:
        data_dir = tables(
            catalog_tables=[
                make_catalog_entry("a.raw.t", "salary", "color"),
                make_catalog_entry("a.mart.t", "old_color", ("old_salary", None, None)),
            ],
            asset_tags=[
                tag("a.raw.t", "salary", "sensitivity", "confidential"),
                tag("a.raw.t", "color", "sensitivity", "public"),
                tag("a.mart.t", "old_color", "sensitivity", held_out_label),
            ],
        )
        scored_df = jobs.suggest_confidential_columns(spark, data_dir).filter(
            "held_out"
        )
        return [
            score for _, score in collect_sorted_rows(scored_df, "column_name", "score")
        ]

    color_score, salary_score = compute_scores("public")
    assert 0 <= color_score < salary_score <= 1
    assert compute_scores("confidential") == pytest.approx([color_score, salary_score])


def test_detects_synthetic_teams_despite_shared_table(spark, tables):
    teams = [{f"{team}{i}" for i in range(4)} for team in "ab"]
    reads = [
        (user, table)
        for team, users in zip("ab", teams)
        for user, table in product(users, ("hub", f"{team}.x", f"{team}.y"))
    ]
    data_dir = tables(
        audit_log=[
            make_audit_event(event_id, march(1), user, full_name_arg=table)
            for event_id, (user, table) in enumerate(
                [*reads, ("loner", "own"), (None, "hub")]
            )
        ],
        group_members=[(user, "team_a") for user in teams[0]],
        grant_log=grant_log(
            ("GRANT", "a0", "SELECT", "TABLE", "a.x"),
            ("GRANT", "a0", "SELECT", "TABLE", "b.x"),
        ),
    )
    steps_by_action = defaultdict(list)
    members_by_group = defaultdict(set)
    for step in jobs.suggest_access_groups(spark, data_dir).collect():
        steps_by_action[step.action].append(step)
    for step in steps_by_action["ADD MEMBER"]:
        members_by_group[step.closest_group].add(step.email)
    assert members_by_group == {"team_a": teams[0], None: teams[1]}
    (grant,) = steps_by_action["GRANT SELECT"]
    assert (grant.table_full_name, grant.replaced_grants, grant.gaining_members) == (
        "a.x",
        1,
        3,
    )
    (revoke,) = steps_by_action["REVOKE SELECT"]
    assert (revoke.email, revoke.table_full_name) == ("a0", "a.x")


def test_suggested_groups_match_ground_truth_teams(spark):
    data_dir = sample_dir("sf0.01")
    teams_df = (
        Dataset(spark, data_dir)
        .table("group_members")
        .filter("group_name LIKE 'team%'")
    )
    steps_df = jobs.suggest_access_groups(spark, data_dir)
    members_df = steps_df.filter("action = 'ADD MEMBER'").join(teams_df, "email")
    matched_users = set(
        collect_sorted_rows(members_df.filter("group_name = closest_group"), "email")
    )
    assert (
        len(matched_users)
        >= 0.8 * len(set(collect_sorted_rows(members_df, "email")))
        > 100
    )


def test_drafts_prefer_lineage_then_name_match_then_column_name(spark, tables):
    documented_columns = [("pay", "int", "Monthly pay"), ("qty", "int", "Units")]
    undocumented_columns = ["pay", "wage", ("max_qty_2", "int", " "), "zipCode"]
    data_dir = tables(
        catalog_tables=[
            make_catalog_entry("a.b.staff", *documented_columns, comment="People"),
            make_catalog_entry(
                "a.b.bills", ("pay", "int", "Amount due"), comment="Bills"
            ),
            make_catalog_entry("a.b.copy", *undocumented_columns, comment="\n"),
        ],
        lineage_log=[
            ("a.b.staff", "a.b.copy", march(1), "pay", target_col)
            for target_col in ("pay", "wage")
        ],
    )
    *column_drafts, table_draft = collect_sorted_rows(
        jobs.draft_asset_comments(spark, data_dir),
        "column_name",
        "basis",
        "draft_comment",
    )
    assert column_drafts == [
        ("max_qty_2", "namesake", "Units (max)"),
        ("pay", "lineage", "Monthly pay"),
        ("wage", "derivation", "Derived from pay (Monthly pay)"),
        ("zipCode", "name", "zip code (int)"),
    ]
    assert "Built from a.b.staff (People)" in table_draft[-1]


def test_drafts_recover_held_out_comments(spark):
    """A draft is correct if it exactly matches a catalog comment on a column of the same name."""
    tables_df, lineage_df = Dataset(spark, sample_dir("sf0.1")).tables(
        "catalog_tables", "lineage_log"
    )
    columns = col("table_columns")
    is_held_out = col("table_schema") == "mart"
    uncommented_columns = transform(
        columns, lambda column: column.withField("comment", lit(""))
    )
    masked_df = tables_df.withColumn(
        "table_columns", when(is_held_out, uncommented_columns).otherwise(columns)
    )

    documented_df = explode_columns(tables_df).filter(trim("comment") != "")
    valid_comments = set(
        collect_sorted_rows(documented_df.select("column_name", "comment").distinct())
    )
    held_out_df = documented_df.filter(is_held_out)
    drafts_df = drafting.draft_column_comments(masked_df, lineage_df).join(
        held_out_df, COLUMN_KEY
    )
    matches = [
        draft in valid_comments
        for draft in collect_sorted_rows(drafts_df, "column_name", "draft_comment")
    ]
    assert len(matches) > 1000 and sum(matches) / len(matches) >= 0.8


def test_answers_match_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    refusal_reasons = {
        "Will it rain tomorrow?": "No known measure",
        "How many orders does AEROSPACE have?": "aerospace",
        "How many open orders are there?": "open",
        "What was the revenue in March?": "march",
    }
    questions = [*CHECKED_QUESTIONS, *refusal_reasons]
    answers = defaultdict(list)
    for row in jobs.answer_data_questions(spark, data_dir, questions).collect():
        answers[row.question].append(row)
    for question, reason in refusal_reasons.items():
        (row,) = answers[question]
        assert row.value is None and reason in row.answer
    for question, (sql, column) in CHECKED_QUESTIONS.items():
        expected = Counter(run_sql(sql, data_dir)[column].to_pylist())
        assert (
            expected and Counter(row.value for row in answers[question]) == expected
        ), question
    assert answers["top five customers by revenue"][0].read_as.endswith("the first 5")


@pytest.mark.parametrize(
    ("question", "dimension", "criteria"),
    [
        ("Bottom 3 nations by orders", "nation", "low orders"),
        ("How many machines has each factory?", "factory", "high machines"),
        (
            "エラーが多く、合格率が低い設備",
            "machine",
            "error events >= 3, pass rate (%) <= 70",
        ),
        (
            "Which factory's machines have the worst pass rate?",
            "factory",
            "low pass rate (%)",
        ),
        (
            "Which line is worst for downtime?",
            "production line",
            "high maintenance minutes",
        ),
        ("東工場で警告が５件以上の機械", "machine", "warning readings >= 5"),
        ("Customers with revenue over 2,000", "customer", "net revenue > 2000"),
    ],
)
def test_parse_question_extracts_dimension_and_criteria(question, dimension, criteria):
    intent = parse_question(question, ["東工場"])
    assert (intent.dimension.name, ", ".join(map(str, intent.criteria))) == (
        dimension,
        criteria,
    )


@pytest.mark.parametrize(
    "question",
    [
        "How many suppliers has each segment?",
        "What was the revenue in 1997?",
        "What is the average revenue per customer?",
        "Which machines have no errors?",
        "Which factory has the highest defect rate?",
        "How many customers have more than 20 orders?",
        "How many machines are in maintenance?",
        "先月の売上",
        "Machines with many errors but few defects",
        "Which machines are in maintenance?",
        "What is the highest revenue?",
        "Revenue by segment and nation",
        "How many parts were ordered?",
    ],
)
def test_parse_question_refuses_partially_supported_questions(question):
    assert isinstance(parse_question(question), Refusal)
