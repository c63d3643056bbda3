"""Sensor reading statistics and threshold-based classification."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    percentile_approx,
    when,
)

from lakesteward.functions.numbers import rounded_ratio
from lakesteward.operators.ranking import rank_rows
from lakesteward.operators.skew import SaltedTable
from lakesteward.plans.factory.model import SENSOR_LIMITS, SensorLimits
from lakesteward.sources.warehouse import row_count_expr, non_null_count_expr

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The maximum rank error is the group size divided by this value.
QUANTILE_ACCURACY = 2000


def compute_reading_stats(
    readings: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and mean per status, ranked by descending count.

    Without ``extra_keys``, the mean mixes units. Only the sum and count are pushed down, because
    databases round averages differently.
    """
    keys = ["status", *extra_keys]
    totals = readings.groupBy(*keys).agg(
        F.sum(row_count_expr(readings)).alias("n"),
        F.sum("value").alias("total"),
        F.sum(non_null_count_expr(readings, "value")).alias("valued"),
    )
    mean = rounded_ratio(col("total"), col("valued"), 2)
    order = [desc("n"), *(asc_nulls_last(key) for key in keys)]
    return rank_rows(totals.select(*keys, "n", mean.alias("avg_value")), order)


def critical_readings(readings: DataFrame) -> DataFrame:
    """Count critical readings per machine, omitting machines with none."""
    critical_df = readings.filter(col("status") == "critical")
    return critical_df.groupBy("machine_id").agg(
        F.sum(row_count_expr(readings)).alias("critical_count")
    )


def derive_status(limits: SensorLimits, value: Column) -> Column:
    """Classify a value against the sensor thresholds.

    Values outside the normal range on the non-critical side are ``out_of_range``.
    """
    if limits.critical < limits.low:
        is_critical = value < limits.critical
        is_warning = value < limits.low
    else:
        is_critical = value > limits.critical
        is_warning = value > limits.high
    return (
        when(is_critical, "critical")
        .when(is_warning, "warning")
        .when(value.between(limits.low, limits.high), "normal")
        .when(value.isNotNull(), "out_of_range")
    )


def classify_readings(
    readings: DataFrame,
    sensors: DataFrame,
    limits: Mapping[str, SensorLimits] = SENSOR_LIMITS,
) -> DataFrame:
    """Derive each reading's status from its value and flag whether the reported status matches."""
    derived_status = coalesce(
        *(
            when(
                col("sensor_type") == sensor_type,
                derive_status(sensor_limits, col("value")),
            )
            for sensor_type, sensor_limits in limits.items()
        )
    )
    return (
        readings.join(sensors, "sensor_id", "left")
        .select("reading_id", "sensor_id", "sensor_type", "value", "status")
        .withColumn("derived_status", derived_status)
        .withColumn("agrees", col("status") == col("derived_status"))
    )


def estimate_reading_percentiles(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Estimate daily percentiles per sensor type and unit using mergeable sketches."""
    keys = ["sensor_type", "unit", "reading_date"]
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    non_null_df = readings.filter(col("value").isNotNull()).select(
        "reading_id",
        "sensor_id",
        "value",
        col("reading_time").cast("date").alias("reading_date"),
    )
    return (
        SaltedTable(non_null_df, ["sensor_id"])
        .join(sensors.select("sensor_id", "sensor_type", "unit"))
        .groupBy(*keys)
        .agg(
            count("*").alias("reading_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
