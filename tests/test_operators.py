"""Ranking, salted joins and time-series operators, compared with brute-force results."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, count, desc, sha1, spark_partition_id

from lakesteward.operators import skew
from lakesteward.operators.ranking import rank_rows, top_per_group
from lakesteward.operators.subset import subset_parents
from lakesteward.operators.timeline import as_of_join, merge_spans, trailing_totals
from lakesteward.sources.dataset import create_literal_df
from tests.support import (
    simulate_executor_loss,
    march,
    get_physical_plan,
    collect_sorted_rows,
)

TIMESTAMPED_SCHEMA = "key int, time timestamp_ntz"


def generate_timestamped_rows(seed: int, row_count: int) -> list[tuple]:
    """Generate (key, time, unique ID) rows with hot key 0 and many duplicate timestamps."""
    rng = Random(seed)
    return [
        (rng.choice((0, 0, 0, 1, 2, 3, 4 + seed)), march(rng.randrange(1, 30)), row_id)
        for row_id in range(row_count)
    ]


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("single_task_rows", [10, 10**6])
def test_single_task_and_distributed_ranks_have_no_gaps(spark, single_task_rows):
    row_count = 300_000
    # The padding keeps the rows from fitting into one partition.
    df = spark.range(row_count).select(
        (col("id") * 7 % row_count).alias("score"),
        sha1(col("id").cast("string")).alias("padding"),
    )
    result_df = rank_rows(df, [desc("score")], single_task_rows)
    simulate_executor_loss(spark)
    assert (
        result_df.filter(col("rank") + col("score") == row_count).count() == row_count
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(20).withColumn("key", col("id") % 2)
    result_df = top_per_group(df, ["key"], [desc("id")], 2)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 18),
        (0, 2, 16),
        (1, 1, 19),
        (1, 2, 17),
    ]
    assert "Partial" in get_physical_plan(result_df)


@pytest.mark.parametrize("size", [0, 3, 7, 50])
def test_subset_parents_selects_lowest_keys(spark, size):
    keys_df = spark.range(30, 0, -3).union(
        create_literal_df(spark, [(None,)], "id long")
    )
    subset_df = subset_parents(keys_df, "id", size, single_task_rows=5)
    assert collect_sorted_rows(subset_df) == [(key,) for key in range(3, 31, 3)][:size]


def test_salted_joins_match_nested_loop_join(spark, any_skew):
    left = [
        (key, row_id) for row_id, key in enumerate([1] * 30 + [2, 3, 3, 4] + [None] * 9)
    ]
    right = [
        (key, row_id) for row_id, key in enumerate([2] * 30 + [1, 1, 3, 3, 5, None])
    ] * 2
    left_df = create_literal_df(spark, left, "key int, a int")
    right_df = create_literal_df(spark, right, "key int, b int")
    expected = sorted(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    )
    assert (
        collect_sorted_rows(skew.join_many_to_many(left_df, right_df, ["key"]))
        == expected
    )
    assert (
        collect_sorted_rows(skew.SaltedTable(left_df, ["key"]).join(right_df))
        == expected
    )


@pytest.mark.parametrize("sizes", [(1000, 1000), (2, 500_000), (500_000, 2)])
def test_many_to_many_join_distributes_hot_key_across_partitions(spark, sizes):
    left_df, right_df = (
        spark.range(size).select((col("id") < 0).alias("key"), col("id").alias(name))
        for name, size in zip("ab", sizes)
    )
    assert (
        max_partition_fraction(skew.join_many_to_many(left_df, right_df, ["key"])) < 0.3
    )


def test_group_totals_are_added_to_every_row(spark, any_skew):
    rows = generate_timestamped_rows(0, 60)
    group_sizes = Counter(key for key, _, _ in rows)
    df = create_literal_df(spark, rows, f"{TIMESTAMPED_SCHEMA}, number int")
    result_df = skew.with_group_totals(df, "key", count("*").alias("size"))
    assert collect_sorted_rows(result_df) == sorted(
        (*row, group_sizes[row[0]]) for row in rows
    )


@pytest.mark.parametrize("inclusive", [False, True])
def test_as_of_join_matches_brute_force(spark, any_skew, inclusive):
    probes = generate_timestamped_rows(1, 60)
    facts = generate_timestamped_rows(2, 150) * 2

    def aggregate_as_of(key, time) -> tuple:
        cutoff = time + timedelta(microseconds=inclusive)
        amounts = [
            amount
            for fact_key, fact_time, amount in facts
            if fact_key == key and fact_time < cutoff
        ]
        return sum(amounts), max(amounts, default=None)

    result_df = as_of_join(
        create_literal_df(spark, probes, f"{TIMESTAMPED_SCHEMA}, probe int"),
        create_literal_df(spark, facts, f"{TIMESTAMPED_SCHEMA}, amount int").withColumn(
            "peak", col("amount")
        ),
        ["key"],
        "time",
        sums=["amount"],
        peaks=["peak"],
        inclusive=inclusive,
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*probe, *aggregate_as_of(*probe[:2])) for probe in probes
    )


def test_trailing_windows_include_start_and_exclude_end(spark, any_skew):
    probes = generate_timestamped_rows(3, 40)
    facts = generate_timestamped_rows(4, 200)
    windows = {"_short": timedelta(days=1), "_long": timedelta(days=10)}

    def compute_totals(key, time) -> list[int]:
        return [
            sum(
                amount
                for fact_key, fact_time, amount in facts
                if fact_key == key and time - duration <= fact_time < time
            )
            for duration in windows.values()
        ]

    result_df = trailing_totals(
        create_literal_df(spark, probes, f"{TIMESTAMPED_SCHEMA}, probe int"),
        create_literal_df(spark, facts, f"{TIMESTAMPED_SCHEMA}, amount int"),
        ["key"],
        "time",
        windows,
        ["amount"],
    )
    assert collect_sorted_rows(result_df) == sorted(
        (*probe, *compute_totals(*probe[:2])) for probe in probes
    )


def test_spans_merge_when_gap_equals_max_gap(spark):
    minutes = [(0, 0), (30, 30), (61, 200), (70, 75), (230, 230), (261, 261)]
    spans = [(1, march(9, 0, start), march(9, 0, end), 1) for start, end in minutes]
    spans_df = create_literal_df(
        spark, spans, f"{TIMESTAMPED_SCHEMA}, until timestamp_ntz, events int"
    )
    merged_df = merge_spans(
        spans_df, ["key"], "time", "until", timedelta(minutes=30), ["events"]
    )
    assert collect_sorted_rows(merged_df) == [
        (1, march(9, 0, start), march(9, 0, end), events)
        for start, end, events in [(0, 30, 2), (61, 230, 3), (261, 261, 1)]
    ]
