"""Predict inspection failures from a machine's recent sensor readings and events."""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_or, col, lit

from lakesteward.functions.numbers import indicator
from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.combine import union_all
from lakesteward.operators.scoring import logistic_scores
from lakesteward.operators.timeline import trailing_totals
from lakesteward.plans.factory.history import READING_COUNTS, build_reading_facts
from lakesteward.sources.scratch import materialize

WINDOWS = {"_1d": timedelta(days=1), "_3d": timedelta(days=3)}
EVENT_COUNTS = ("event_count", "error_count", "maintenance_count")
REGULARIZATION = 0.001

# Use ratios instead of counts to avoid bias against machines with many sensors.
RATIO_FEATURES = (
    ("critical_count", "reading_count"),
    ("warning_count", "reading_count"),
    ("error_count", "event_count"),
    ("maintenance_count", "event_count"),
)

# Added to every denominator so that small samples (e.g. 1 of 1) don't produce extreme ratios.
SMOOTHING = 2


def build_inspection_features(
    inspections: DataFrame, readings: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each distinct inspection with its outcome and its machine's trailing counts.

    Counts include only readings and events strictly before the inspection.
    """
    outcomes = inspections.groupBy(
        "inspection_id", "machine_id", col("inspection_time").alias("time")
    ).agg(bool_or(col("result") == "fail").alias("failed"))
    event_facts = events.select(
        "machine_id",
        col("event_time").alias("time"),
        lit(1).alias("event_count"),
        indicator(col("event_type") == "error").alias("error_count"),
        indicator(col("event_type") == "maintenance").alias("maintenance_count"),
    )
    facts = union_all([build_reading_facts(readings), event_facts])
    count_columns = [*READING_COUNTS, *EVENT_COUNTS]
    features_df = trailing_totals(
        outcomes, facts, ["machine_id"], "time", WINDOWS, count_columns
    )
    return features_df.withColumnRenamed("time", "inspection_time")


def predict_failures(
    inspections: DataFrame,
    readings: DataFrame,
    events: DataFrame,
    score_since: datetime,
) -> DataFrame:
    """Train on inspections before ``score_since`` and score those at or after it."""
    features_df = materialize(
        build_inspection_features(inspections, readings, events)
    ).select(
        "inspection_id",
        "machine_id",
        "inspection_time",
        "failed",
        _build_feature_vector().alias("features"),
    )
    is_training = col("inspection_time") < timestamp_literal(score_since)
    training_df = features_df.filter(is_training).select(
        "features", col("failed").alias("label"), lit(1.0).alias("weight")
    )
    return logistic_scores(
        training_df, features_df.filter(~is_training), REGULARIZATION
    )


def _build_feature_vector() -> Column:
    ratios = (
        col(numerator + window_suffix) / (col(denominator + window_suffix) + SMOOTHING)
        for window_suffix in WINDOWS
        for numerator, denominator in RATIO_FEATURES
    )
    return array_to_vector(array(*ratios))
