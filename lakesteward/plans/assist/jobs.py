"""Jobs that generate suggestions, draft comments and answer questions from a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakesteward import defaults
from lakesteward.operators.combine import union_all
from lakesteward.plans.assist import drafting, grouping, sensitivity
from lakesteward.plans.assist.questions import answer_questions
from lakesteward.sources.dataset import Dataset
from lakesteward.sources.workspace import Workspace

STANDING_QUESTIONS = (
    "What is the net revenue of each market segment?",
    "Who are the top 5 customers by net revenue?",
    "Which 10 parts are ordered most?",
    "Which 10 customers buy from the most suppliers?",
    "How many orders does the AUTOMOBILE segment have?",
    "Which 5 machines have the lowest pass rate?",
    "How many critical readings does each factory have?",
    "Which 10 machines spent the longest in maintenance?",
    "Which machines have many errors and a low pass rate?",
)


def suggest_confidential_columns(
    spark: SparkSession, data_dir: str, held_out_schema: str = "mart"
) -> DataFrame:
    """Score how likely each column is to be confidential, using a model trained on tagged columns.

    Returns one row per catalog column, scored from 0 to 1 by its name, type and comment. Tags in
    schemas named ``held_out_schema`` are excluded from training so they can be used for evaluation.
    """
    tables, tags = Dataset(spark, data_dir).tables("catalog_tables", "asset_tags")
    return sensitivity.score_confidentiality(tables, tags, held_out_schema)


def suggest_access_groups(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """Group users by the tables they read, and propose group grants to replace direct grants.

    Returns one row per action: add a member, grant the group a table that at least ``min_share`` of
    its members read and some have direct grants on, or revoke a direct grant that this replaces.
    """
    inputs = Dataset(spark, data_dir).tables("audit_log", "group_members", "grant_log")
    return grouping.build_group_proposals(*inputs, min_share)


def draft_asset_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft a comment for every undocumented table and column.

    Column drafts use the nearest upstream column's comment, or else the most common comment for
    that name. Each draft includes its basis and evidence; table drafts have a null column name.
    """
    tables, lineage = Dataset(spark, data_dir).tables("catalog_tables", "lineage_log")
    draft_fns = (drafting.draft_column_comments, drafting.draft_table_comments)
    return union_all(draft_fn(tables, lineage) for draft_fn in draft_fns)


def answer_data_questions(
    spark: SparkSession,
    data_dir: str,
    questions: Sequence[str] = STANDING_QUESTIONS,
    schema: str = defaults.SALES_SCHEMA,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Answer English or Japanese questions about order and machine metrics.

    Returns one row per question, ranked member and measure, including how the question was parsed.
    Rows are limited only if the question specifies a count. A question with an unsupported term
    returns one row with the reason. Summaries stored in the workspace are reused.
    """
    return answer_questions(Dataset(spark, data_dir), questions, schema, workspace)
