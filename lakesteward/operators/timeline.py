"""Skew-tolerant as-of joins, trailing window aggregates and interval merging.

A window partitioned by machine or user sends all rows of a skewed key to a single task. Here a
skewed key's history is split into time slices that are processed in parallel, and only per-slice
totals are carried forward. Cost is linear in the row count: rows are never joined to earlier rows.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    lit,
    posexplode,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from lakesteward.functions.times import period_number
from lakesteward.operators.combine import union_all
from lakesteward.operators.skew import find_skewed_keys, estimate_key_loads

Aggregates = Mapping[str, Callable[[str], Column]]

# A key with n rows gets sqrt(n) slices per period, which keeps both slice size and count small.
SLICING_PERIOD = timedelta(weeks=1)


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Sequence[str] = (),
    peaks: Sequence[str] = (),
    inclusive: bool = False,
) -> DataFrame:
    """Add ``prior_<name>`` columns to each probe row, aggregating earlier facts with the same key.

    Columns in ``sums`` are summed, defaulting to 0, and columns in ``peaks`` take the maximum.
    Facts with the same timestamp as the probe are included only if ``inclusive``. Keys and
    timestamps must not be null.
    """
    keys = list(keys)
    aggregates = dict.fromkeys(sums, F.sum) | dict.fromkeys(peaks, F.max)
    probe_rows = probes.withColumn("_turn", lit(1 if inclusive else -1))
    fact_rows = facts.select(*keys, time_col, *aggregates, lit(0).alias("_turn"))
    timeline, partition_cols = union_all([probe_rows, fact_rows]), keys

    skewed_keys = find_skewed_keys(estimate_key_loads(timeline, keys))
    if skewed_keys is not None:
        timeline, partition_cols = _slice_skewed_keys(
            probe_rows, fact_rows, skewed_keys, keys, time_col, aggregates
        ), [*keys, "_slice"]

    prior_cols = {
        f"prior_{name}": zeroifnull(agg_expr) if name in sums else agg_expr
        for name, agg_expr in _aggregate_preceding(
            aggregates, partition_cols, [time_col, "_turn"]
        ).items()
    }
    return (
        timeline.withColumns(prior_cols)
        .filter(col("_turn") != 0)
        .select(*probes.columns, *prior_cols)
    )


def trailing_totals(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    windows: Mapping[str, timedelta],
    sums: Sequence[str],
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Aggregate facts over trailing windows that end just before each distinct probe row.

    Each sum is the difference of two running totals and is returned once per window, suffixed with
    the window's name. Columns in ``peaks`` take the maximum over all facts before the probe.
    """
    offsets = list(dict.fromkeys([timedelta(0), *windows.values()]))
    boundaries = probes.select(
        *keys,
        struct(*probes.columns).alias("_probe"),
        posexplode(array(*(col(time_col) - lit(offset) for offset in offsets))).alias(
            "_edge", time_col
        ),
    )

    def get_prior_value(offset: timedelta, name: str) -> Column:
        return F.max(when(col("_edge") == offsets.index(offset), col(f"prior_{name}")))

    zero_offset = timedelta(0)
    return (
        as_of_join(boundaries, facts, keys, time_col, sums, peaks)
        .groupBy(*(col("_probe")[name].alias(name) for name in probes.columns))
        .agg(
            *(
                (
                    get_prior_value(zero_offset, name) - get_prior_value(offset, name)
                ).alias(name + suffix)
                for suffix, offset in windows.items()
                for name in sums
            ),
            *(get_prior_value(zero_offset, name).alias(name) for name in peaks),
        )
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    sums: Sequence[str],
) -> DataFrame:
    """Merge each key's time spans that overlap or are at most ``max_gap`` apart, totaling ``sums``.

    Spans that start in the same period of length ``max_gap`` always merge, so they are
    pre-aggregated. This leaves at most one row per key and period, regardless of data volume, and
    only those rows go through the window function.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sums),
    ]
    periods = spans.groupBy(
        *keys, period_number(col(start_col), max_gap).alias("_period")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*keys).orderBy("_period")
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn("_after_gap", col(start_col) > prev_max_end + lit(max_gap))
        .withColumn("_span", count_if("_after_gap").over(window))
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def _slice_skewed_keys(
    probes: DataFrame,
    facts: DataFrame,
    skewed_keys: DataFrame,
    keys: list[str],
    time_col: str,
    aggregates: Aggregates,
) -> DataFrame:
    """Build the timeline with a ``_slice`` for skewed keys and one carry-forward row per slice.

    That row aggregates all earlier slices and has a null timestamp, so it sorts first. Facts with
    the same timestamp are pre-aggregated, since slicing can't split them.
    """
    slice_id = period_number(col(time_col), lit(SLICING_PERIOD) / sqrt("_load"))
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregates.items()]
    sliced_facts = (
        facts.join(skewed_keys, keys)
        .groupBy(*keys, slice_id.alias("_slice"), time_col, "_turn")
        .agg(*agg_exprs)
    )
    sliced_probes = probes.join(skewed_keys, keys, "left").withColumn(
        "_slice", slice_id
    )
    carry_forward_rows = (
        union_all([sliced_facts, sliced_probes.dropna(subset="_slice")])
        .groupBy(*keys, "_slice")
        .agg(*agg_exprs)
        .withColumns(
            {**_aggregate_preceding(aggregates, keys, ["_slice"]), "_turn": lit(0)}
        )
    )
    return union_all(
        [
            sliced_probes,
            facts.join(skewed_keys, keys, "left_anti"),
            sliced_facts,
            carry_forward_rows,
        ]
    )


def _aggregate_preceding(
    aggregates: Aggregates, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {name: agg_func(name).over(window) for name, agg_func in aggregates.items()}
