"""Resolve a user's effective access to a table and apply it on read.

Clearances are computed in Spark from the governance tables. Each is a single small row per reader,
so it is inlined into the query plan as literals: row filters are pushed down to the scan and masked
columns are never read. This produces governed views and extracts; it doesn't protect against
direct access to the underlying files.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    when,
)

from lakesteward.operators.combine import union_all
from lakesteward.plans.access.policies import BINDING_KEY, FILTER, MASK
from lakesteward.plans.access.principals import policy_groups, with_principals
from lakesteward.plans.access.privileges import (
    READ_RIGHTS,
    has_read_access,
    build_privilege_aggregates,
)
from lakesteward.plans.access.protections import filter_rows, mask_column
from lakesteward.sources.dataset import create_literal_df

# A rule either grants a principal read privileges or references it in a policy bound to a column.
RULE_SCHEMA = (
    "principal string, policy_id bigint, policy_type string, column_name string, spared boolean, "
    "function_name string, " + ", ".join(f"{right} boolean" for right in READ_RIGHTS)
)


class AccessDenied(PermissionError):
    """Raised when the reader lacks a required privilege, as distinct from an empty result."""


@dataclass(frozen=True)
class Clearance:
    """A reader's effective access to a single table."""

    email: str
    groups: Sequence[str]
    allowed: bool
    filtered_columns: Sequence[str]
    masked_columns: Sequence[str]
    # (policy type, column, function) per binding. The default function applies if none is given.
    bindings: Sequence[tuple[str, str, str | None]] = ()

    def protect(self, df: DataFrame) -> DataFrame:
        """Apply all row filters to the raw values, then the masks. Privileges aren't checked."""
        for column in self.filtered_columns:
            for function in self._functions(FILTER, column):
                df = filter_rows(df, column, self.groups, function)
        for column in self.masked_columns:
            for function in self._functions(MASK, column):
                df = mask_column(df, column, self.groups, function)
        return df

    def read(self, df: DataFrame) -> DataFrame:
        """Return the filtered and masked rows for this reader, or raise ``AccessDenied``."""
        if not self.allowed:
            raise AccessDenied(f"{self.email} may not read this table")
        return self.protect(df)

    def _functions(self, policy_type: str, column: str) -> list[str | None]:
        """Return the functions to apply, default last so no other mask can overwrite its null."""
        function_names = [
            binding[2]
            for binding in self.bindings
            if binding[:2] == (policy_type, column)
        ]
        return sorted(function_names, key=lambda name: (name is None, name)) or [None]


def build_clearances(
    users: DataFrame,
    members: DataFrame,
    rules: Sequence[DataFrame],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``Clearance`` fields for each distinct row of ``users``.

    ``by`` lists extra join keys shared by users and rules, to evaluate several rule sets in one plan.
    The collected arrays are bounded by the table's columns and the functions bound to them.
    """
    user_key = ["email", *by]
    all_rules = union_all(
        [create_literal_df(users.sparkSession, [], RULE_SCHEMA), *rules]
    )
    binding = struct("policy_type", "column_name", "function_name")
    bindings = sort_array(collect_set(when(~col("spared"), binding)))

    def get_bound_columns(policy_type: str) -> Column:
        matching_bindings = F.filter("bindings", lambda x: x.policy_type == policy_type)
        return array_distinct(matching_bindings.column_name)

    return (
        with_principals(users, members)
        .join(all_rules, ["principal", *by], "left")
        .groupBy(*user_key, *BINDING_KEY)
        .agg(*build_privilege_aggregates(), bool_or("spared").alias("spared"))
        .groupBy(*user_key)
        .agg(*build_privilege_aggregates(), bindings.alias("bindings"))
        .join(policy_groups(members), "email", "left")
        .select(
            *user_key,
            coalesce("groups", array()).alias("groups"),
            # A user with no group memberships is offboarded, regardless of any remaining grants.
            (has_read_access() & col("groups").isNotNull())
            .eqNullSafe(True)
            .alias("allowed"),
            get_bound_columns(FILTER).alias("filtered_columns"),
            get_bound_columns(MASK).alias("masked_columns"),
            "bindings",
        )
    )


def look_up_clearances(
    emails: Sequence[str], members: DataFrame, rules: Sequence[DataFrame] = ()
) -> list[Clearance]:
    """Return the clearances for the given users, sorted by email."""
    users = create_literal_df(
        members.sparkSession, [(email,) for email in set(emails)], "email string"
    )
    clearances = build_clearances(
        users, members.filter(col("email").isin(*emails)), rules
    )
    return [Clearance(**row.asDict()) for row in sorted(clearances.collect())]
