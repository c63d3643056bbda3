"""Governed tag definitions, tag change request validation and the tag store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from lakesteward.operators.combine import attach_rollups
from lakesteward.operators.ranking import top_per_group
from lakesteward.plans.audit.events import OBJECT_PARAM, param
from lakesteward.plans.catalog.assets import COLUMN_KEY, normalize_tag_columns
from lakesteward.sources.change_log import ChangeLog
from lakesteward.sources.dataset import create_literal_df
from lakesteward.sources.scratch import materialize
from lakesteward.sources.workspace import Workspace

GovernedTags = Mapping[str, Sequence[str]]

# Allowed values for each governed tag key. Ungoverned keys accept any value.
GOVERNED_TAGS = {
    "sensitivity": ("confidential", "internal", "public"),
    "domain": ("procurement", "sales"),
    "layer": ("master", "transaction", "analytics"),
}
TAG_DESCRIPTIONS = {
    "sensitivity": "How closely the data must be guarded",
    "domain": "The part of the business that the data belongs to",
    "layer": "How far the data has been refined",
}

TAG_REQUEST_ACTION = "requestTagChange"
TAG_KEY = [*COLUMN_KEY, "tag_name"]
ACCEPTED = "accepted"

TAG_STORE_SCHEMA = """
    table_full_name string, column_name string, tag_name string, tag_value string,
    operation string, event_time timestamp_ntz, event_id bigint"""


def has_forbidden_value(governed: GovernedTags) -> Column:
    """Check whether ``tag_name`` is governed and ``tag_value`` is null or not an allowed value."""
    value = col("tag_value")
    violation_checks = (
        when(col("tag_name") == key, value.isNull() | ~value.isin(*allowed_values))
        for key, allowed_values in governed.items()
    )
    return coalesce(*violation_checks, lit(False))


def count_tag_usage(
    tags: DataFrame, governed: GovernedTags = GOVERNED_TAGS
) -> DataFrame:
    """Count total and invalid uses of each governed tag key, including unused keys."""
    usage_counts = (
        tags.filter(col("tag_name").isin(*governed))
        .groupBy("tag_name")
        .agg(
            count_if(col("column_name").isNull()).alias("table_uses"),
            count("column_name").alias("column_uses"),
            count("*").alias("total_uses"),
            count_if(has_forbidden_value(governed)).alias("invalid_uses"),
        )
    )
    governed_keys = create_literal_df(
        tags.sparkSession, [(key,) for key in governed], "tag_name string"
    )
    return attach_rollups(governed_keys, [usage_counts], "tag_name")


def validate_requests(
    audit: DataFrame, governed: GovernedTags = GOVERNED_TAGS
) -> DataFrame:
    """Return distinct tag change requests with their event time and a validation ``verdict``."""
    operation = col("operation")
    is_malformed = (
        col("table_full_name").isNull()
        | col("tag_name").isNull()
        | operation.isNull()
        | ~operation.isin("SET", "UNSET")
    )
    validation_result = (
        when(is_malformed, "malformed")
        .when((operation == "SET") & has_forbidden_value(governed), "value_not_allowed")
        .otherwise(ACCEPTED)
    )
    param_keys = ("column_name", "operation", "tag_name", "tag_value")
    return (
        audit.filter(col("action_name") == TAG_REQUEST_ACTION)
        .select(
            "event_id",
            "event_time",
            param(OBJECT_PARAM).alias("table_full_name"),
            *(param(key).alias(key) for key in param_keys),
        )
        .distinct()
        .withColumn("verdict", validation_result)
    )


class TagStore:
    """Stores a workspace's tags along with the latest request applied to each.

    A removed tag's UNSET request is kept as a tombstone, so that an older, late-arriving SET
    can't restore the tag.
    """

    def __init__(self, workspace: Workspace, governed: GovernedTags = GOVERNED_TAGS):
        self.workspace = workspace
        self.governed = governed
        self.table = ChangeLog(
            workspace.folder("tags"), TAG_STORE_SCHEMA, _keep_latest_per_tag
        )

    def start_from(self, tags: DataFrame) -> None:
        """Seed the store with existing tags, without validation. No-op if already initialized."""
        if not self.table.version():
            self.table.upsert(normalize_tag_columns(tags).select(*TAG_KEY, "tag_value"))

    def apply_requests(self, audit: DataFrame) -> None:
        """Upsert valid tag requests from ``audit``; save the rest to ``rejected_tag_requests``."""
        requests = materialize(validate_requests(audit, self.governed))
        is_accepted = col("verdict") == ACCEPTED
        comment = "Tag requests that the latest merge refused, with the reason"
        self.workspace.save(
            "rejected_tag_requests", requests.filter(~is_accepted), comment
        )
        self.table.upsert(requests.filter(is_accepted).drop("verdict"))

    def current(self) -> DataFrame:
        """Return the active tags. Tags whose definition was dropped remain as ungoverned tags."""
        return (
            self.table.read()
            .filter(~col("operation").eqNullSafe("UNSET"))
            .select(
                *TAG_KEY,
                "tag_value",
                col("tag_name").isin(*self.governed).alias("governed"),
                col("event_id").alias("last_event_id"),
            )
        )


def _keep_latest_per_tag(rows: DataFrame) -> DataFrame:
    latest_first = [desc("event_time"), desc("event_id")]
    return top_per_group(rows, TAG_KEY, latest_first, 1).drop("rank")
