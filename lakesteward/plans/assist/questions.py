"""Answer natural-language questions using the order and machine summaries.

Each question is matched against the glossary and against dimension values in the data (segments,
nations, factories, etc.), then translated into an aggregation. Every answer includes the parsed
interpretation in ``read_as``, so users can spot a misinterpreted question.
"""

import operator
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    expr,
    format_number,
    format_string,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    sort_array,
    struct,
    when,
)

from lakesteward.functions.names import build_full_name
from lakesteward.functions.text import has_content
from lakesteward.operators.combine import run_concurrently, union_all
from lakesteward.operators.ranking import rank_rows, top_ranked
from lakesteward.plans.assist import glossary
from lakesteward.plans.assist.glossary import Subject
from lakesteward.plans.assist.intents import (
    Intent,
    Refusal,
    parse_question,
    detect_subject,
)
from lakesteward.plans.factory.health import machine_health
from lakesteward.plans.orders.model import Sales
from lakesteward.plans.orders.summary import aggregate_line_items, build_order_summary
from lakesteward.sources.dataset import TableSource, create_literal_df
from lakesteward.sources.scratch import materialize
from lakesteward.sources.workspace import Workspace

ANSWER_SCHEMA = """
    question_id int, question string, read_as string, rank bigint, member string, measure string,
    value double, answer string, source_table string"""

COMPARISONS = {">": operator.gt, ">=": operator.ge, "<": operator.lt, "<=": operator.le}


def build_subject_summary(source: TableSource, subject: Subject) -> DataFrame:
    """Build the summary DataFrame used to answer questions about a subject."""

    def build_demand_summary(
        table: str, join_key: str, line_item_key: str
    ) -> DataFrame:
        totals = aggregate_line_items(
            source.table("lineitem"), line_item_key
        ).withColumnRenamed(line_item_key, join_key)
        return source.table(table).join(totals, join_key)

    factory_tables = (
        "machines",
        "sensor_readings",
        "production_events",
        "quality_inspections",
    )
    builders: dict[Subject, Callable[[], DataFrame]] = {
        glossary.CUSTOMERS: lambda: build_order_summary(Sales.read(source)),
        glossary.PARTS: lambda: build_demand_summary("part", "p_partkey", "l_partkey"),
        glossary.SUPPLIERS: lambda: build_demand_summary(
            "supplier", "s_suppkey", "l_suppkey"
        ),
        glossary.MACHINES: lambda: machine_health(*map(source.table, factory_tables)),
    }
    return builders[subject]()


def answer_questions(
    source: TableSource,
    questions: Sequence[str],
    schema: str,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return one row per question, ranked member and measure, or one row per refused question.

    Each required summary is read from the workspace if available, and otherwise computed once. The
    source table's owner and certification status come from the catalog entries for ``schema``.
    """
    catalog = source.table("catalog_tables")
    spark = catalog.sparkSession

    def load_or_build_summary(subject: Subject) -> DataFrame:
        is_storable = workspace and subject in (glossary.CUSTOMERS, glossary.MACHINES)
        stored_summary = is_storable and workspace.find(subject.table)
        return stored_summary or materialize(build_subject_summary(source, subject))

    subjects = list(set(map(detect_subject, questions)) - {None})
    summaries = dict(
        zip(subjects, run_concurrently(spark, load_or_build_summary, subjects))
    )

    def answer_question(indexed_question: tuple[int, str]) -> DataFrame:
        question_id, question = indexed_question
        subject = detect_subject(question)
        member_filters = (
            _find_mentioned_members(question, subject, summaries[subject])
            if subject
            else {}
        )
        parsed = parse_question(
            question, [name for names in member_filters.values() for name in names]
        )
        if isinstance(parsed, Refusal):
            answer = create_literal_df(spark, [(str(parsed),)], "answer string")
        else:
            answer = _build_answer(question, parsed, member_filters, summaries[subject])
        return answer.withColumns(
            {"question_id": lit(question_id), "question": lit(question)}
        )

    answers = run_concurrently(spark, answer_question, enumerate(questions, start=1))
    source_metadata = catalog.filter(
        build_full_name("table_catalog", "table_schema") == schema
    ).select(
        col("table_name").alias("source_table"),
        col("table_owner").alias("source_owner"),
        col("certified").alias("source_certified"),
    )
    all_answers = union_all([create_literal_df(spark, [], ANSWER_SCHEMA), *answers])
    return all_answers.join(source_metadata, "source_table", "left").select(
        *all_answers.columns, "source_owner", "source_certified"
    )


def _build_answer(
    question: str, intent: Intent, member_filters: dict, summary: DataFrame
) -> DataFrame:
    for column, values in member_filters.items():
        summary = summary.filter(col(column).isin(values))
    if intent.member_key:
        summary = summary.filter(
            col(intent.dimension.key) == lit(intent.member_key).try_cast("long")
        )
    interpretation_parts = [
        " and ".join(map(str, intent.criteria)),
        f"per {intent.dimension.name}" if intent.dimension else "in total",
        *(f"for {' or '.join(values)}" for values in member_filters.values()),
        f"with number {intent.member_key}" if intent.member_key else None,
        None if intent.limit is None else f"limited to the first {intent.limit}",
    ]
    is_japanese = re.search(glossary.HIRAGANA_PATTERN, question)

    def build_measure_struct(measure: glossary.Measure) -> Column:
        value = col(measure.name)
        label = measure.japanese_name if is_japanese else measure.name
        formatted_value = coalesce(
            replace(format_number(value, 2), lit(".00")), lit("-")
        )
        return struct(
            lit(measure.name).alias("measure"),
            value.alias("value"),
            format_string("%s: %s %s", "member", lit(label), formatted_value).alias(
                "answer"
            ),
        )

    return _rank_members(summary, intent).select(
        "rank",
        "member",
        inline(array(*map(build_measure_struct, intent.measures))),
        lit(" ".join(filter(None, interpretation_parts))).alias("read_as"),
        lit(intent.subject.table).alias("source_table"),
    )


def _find_mentioned_members(
    question: str, subject: Subject, summary: DataFrame
) -> dict[str, list[str]]:
    """Return the values that appear as whole words in the question, keyed by label column."""
    question_lower = lower(lit(question))

    def pad_tokens(text: Column) -> Column:
        return regexp_replace(text, "[a-z0-9]+", " $0 ")

    def collect_matches(column: str) -> Column:
        value = lower(column)
        is_whole_word = has_content(value) & pad_tokens(question_lower).contains(
            pad_tokens(value)
        )
        is_mentioned = question_lower.contains(value) & is_whole_word
        return sort_array(collect_set(when(is_mentioned, col(column)))).alias(column)

    matches = (
        summary.agg(*(collect_matches(dim.label) for dim in subject.dimensions))
        .first()
        .asDict()
    )
    return {column: values for column, values in matches.items() if values}


def _rank_members(summary: DataFrame, intent: Intent) -> DataFrame:
    """Aggregate by dimension member, filter by the criteria and rank with nulls last."""
    dimension = intent.dimension
    criteria = intent.criteria
    limit = intent.limit
    agg_exprs = [
        expr(measure.aggregate).cast("double").alias(measure.name)
        for measure in intent.measures
    ]
    if dimension is None:
        return summary.agg(lit(1).alias("rank"), lit("all").alias("member"), *agg_exprs)

    member = coalesce(dimension.label, lit("(none)"))
    if dimension.key:
        member = format_string("%s [%s]", member, dimension.key)
    aggregated = summary.groupBy(member.alias("member")).agg(*agg_exprs)
    sort_keys = [
        col(criterion.measure.name) * (-1 if criterion.ascending else 1)
        for criterion in criteria
    ]
    for criterion in criteria:
        for comparison, threshold in criterion.bounds:
            aggregated = aggregated.filter(
                COMPARISONS[comparison](col(criterion.measure.name), threshold)
            )

    order_by = [*(key.desc() for key in sort_keys), "member"]
    return (
        rank_rows(aggregated, order_by)
        if limit is None
        else top_ranked(aggregated, order_by, limit)
    )
