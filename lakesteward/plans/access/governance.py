"""Immutable governance state and the administrative operations that update it."""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    lit,
    when,
)
from pyspark.sql.types import StructType

from lakesteward.functions.names import build_full_name
from lakesteward.functions.times import timestamp_literal
from lakesteward.operators.combine import run_concurrently
from lakesteward.operators.ranking import rank_rows
from lakesteward.plans.access.clearances import Clearance, look_up_clearances
from lakesteward.plans.access.grants import (
    GRANT,
    GRANT_KEY,
    REVOKE,
    REVOKE_ALL,
    get_active_grants,
)
from lakesteward.plans.access.policies import FILTER, MASK, get_table_rules
from lakesteward.plans.access.privileges import READ_PRIVILEGES, get_table_privileges
from lakesteward.plans.catalog.assets import (
    TABLE_NAME_PARTS,
    filter_by_values,
    parse_scopes,
)
from lakesteward.plans.catalog.tagging import GOVERNED_TAGS, TAG_DESCRIPTIONS
from lakesteward.sources.dataset import TableSource, create_literal_df
from lakesteward.sources.schemas import DECLARED_SCHEMAS
from lakesteward.sources.scratch import materialize
from lakesteward.sources.workspace import Workspace

NO_OWNER = "(no owner)"

_TABLES = (
    "group_members",
    "catalog_tables",
    "grant_log",
    "asset_tags",
    "access_policies",
)
_DEFINITIONS_TABLE = "governed_tags"


class TagValueNotAllowed(ValueError):
    """Raised when a tag value is not allowed by a governed tag definition."""


class TagDefinition(NamedTuple):
    """The description and allowed values of a governed tag key."""

    description: str
    values: Sequence[str]


def _default_tag_definitions() -> dict[str, TagDefinition]:
    return {
        key: TagDefinition(TAG_DESCRIPTIONS[key], values)
        for key, values in GOVERNED_TAGS.items()
    }


@dataclass(frozen=True)
class Policy:
    """A column mask or row filter on columns with a given tag in a catalog, schema or table.

    If ``function`` is not set, masks return null and row filters filter by market segment.
    """

    name: str
    scope: str
    policy_type: str
    tag_name: str
    tag_value: str
    to_principals: Sequence[str]
    except_principals: Sequence[str] = ()
    function: str | None = None

    def __post_init__(self):
        if self.policy_type not in (MASK, FILTER):
            raise ValueError(
                f"A policy is a {MASK} or a {FILTER}, not {self.policy_type!r}"
            )


@dataclass(frozen=True)
class Governance:
    """The tables and tag definitions that determine data access.

    Updates return a new instance without writing, so they can be previewed before calling ``store``.
    """

    group_members: DataFrame
    catalog_tables: DataFrame
    grant_log: DataFrame
    asset_tags: DataFrame
    access_policies: DataFrame
    tag_definitions: Mapping[str, TagDefinition] = field(
        default_factory=_default_tag_definitions
    )

    @classmethod
    def read(cls, source: TableSource) -> "Governance":
        """Load the governance tables and any stored tag definitions from a dataset or workspace."""
        state = cls(**{name: source.table(name) for name in _TABLES})
        if definitions_df := isinstance(source, Workspace) and source.find(
            _DEFINITIONS_TABLE
        ):
            definitions = {
                key: TagDefinition(*rest) for key, *rest in definitions_df.collect()
            }
            return state.with_tag_definitions(definitions)
        return state

    @classmethod
    def empty(cls, members: DataFrame) -> "Governance":
        """Create a state with group memberships but no tables, grants, asset tags or policies."""
        spark = members.sparkSession
        empty_tables = {
            name: create_literal_df(spark, [], DECLARED_SCHEMAS[name])
            for name in _TABLES
        }
        return cls(**empty_tables | {"group_members": members})

    def store(self, workspace: Workspace) -> "Governance":
        """Overwrite the workspace's governance tables. Safe even if this state reads from them."""
        spark = workspace.spark
        staged = run_concurrently(
            spark, lambda name: (name, materialize(getattr(self, name))), _TABLES
        )
        staged.append((_DEFINITIONS_TABLE, self.definition_rows()))
        run_concurrently(spark, lambda table: workspace.save(*table), staged)
        return Governance.read(workspace)

    def rules(self, table: str, columns: Sequence[str]) -> list[DataFrame]:
        """Return the privileges and policy bindings that apply to a table."""
        return [
            get_table_privileges(self.grant_log, self.catalog_tables, table),
            get_table_rules(self.access_policies, self.asset_tags, table, columns),
        ]

    def clearances(
        self, table: str, columns: Sequence[str], readers: Sequence[str]
    ) -> list[Clearance]:
        """Resolve each reader's privileges and applicable policies for a table."""
        return look_up_clearances(
            readers, self.group_members, self.rules(table, columns)
        )

    def read_as(self, reader: str, table: str, df: DataFrame) -> DataFrame:
        """Apply the reader's row filters and masks to ``df``, or raise ``AccessDenied``."""
        (clearance,) = self.clearances(table, df.columns, [reader])
        return clearance.read(df)

    def register_table(
        self,
        table: str,
        schema: StructType,
        owner: str = NO_OWNER,
        comment: str | None = None,
    ) -> "Governance":
        """Upsert the catalog entry for a managed table and its columns.

        ``owner`` applies only to the table, not to its schema or catalog.
        """
        columns = [
            (
                column.name,
                column.dataType.simpleString(),
                column.metadata.get("comment"),
            )
            for column in schema
        ]
        owners = (owner, NO_OWNER, NO_OWNER)
        entry = (
            *table.split("."),
            "MANAGED",
            "PARQUET",
            *owners,
            False,
            comment,
            [],
            columns,
        )
        state_without_table = self._without("catalog_tables", _matches_table(table))
        return state_without_table._with_rows("catalog_tables", [entry])

    def certify(self, table: str) -> "Governance":
        """Mark a table as certified."""
        return self._with_entries("certified", col("certified") | _matches_table(table))

    def add_member(self, email: str, group: str) -> "Governance":
        """Add a user to a group."""
        return self._with_rows("group_members", [(email, group)])

    def drop_group(self, group: str) -> "Governance":
        """Remove all members of a group. Its grants remain in the log but apply to no users."""
        return self._without("group_members", col("group_name") == group)

    def grant(
        self,
        principal: str,
        privilege: str,
        securable_type: str,
        securable: str,
        event_time: datetime,
    ) -> "Governance":
        """Grant a privilege on any type of securable. For recipients, grant SELECT on a SHARE."""
        return self._logged(
            [(event_time, GRANT, principal, privilege, securable_type, securable)]
        )

    def grant_read(
        self, principal: str, table: str, event_time: datetime
    ) -> "Governance":
        """Grant SELECT on a table, plus USE CATALOG and USE SCHEMA on its parents."""
        required_grants = zip(READ_PRIVILEGES, parse_scopes(table), strict=True)
        return self._logged(
            [
                (event_time, GRANT, principal, privilege, *scope)
                for privilege, scope in required_grants
            ]
        )

    def revoke(
        self,
        principal: str,
        privilege: str,
        securable_type: str,
        securable: str,
        event_time: datetime,
    ) -> "Governance":
        """Revoke a privilege. Grants on parent and child securables are unaffected."""
        return self._logged(
            [(event_time, REVOKE, principal, privilege, securable_type, securable)]
        )

    def revoke_all(
        self, principal: str, securable_type: str, securable: str, event_time: datetime
    ) -> "Governance":
        """Revoke all of a principal's privileges on a securable."""
        return self._logged(
            [(event_time, REVOKE_ALL, principal, None, securable_type, securable)]
        )

    def with_tag_definitions(
        self, definitions: Mapping[str, TagDefinition]
    ) -> "Governance":
        """Replace all governed tag definitions."""
        return replace(self, tag_definitions=definitions)

    def definition_rows(self) -> DataFrame:
        """Return the tag definitions as a DataFrame."""
        rows = [(key, *definition) for key, definition in self.tag_definitions.items()]
        schema = "tag_name string, description string, allowed_values array<string>"
        return create_literal_df(self.asset_tags.sparkSession, rows, schema)

    def define_tag(
        self, key: str, values: Sequence[str], description: str = ""
    ) -> "Governance":
        """Define a governed tag. This is a no-op if the key is already defined."""
        new_definition = {key: TagDefinition(description, tuple(values))}
        return self.with_tag_definitions({**new_definition, **self.tag_definitions})

    def alter_tag(self, key: str, values: Sequence[str]) -> "Governance":
        """Replace a governed tag's allowed values. Existing assignments are not revalidated."""
        updated_definition = self.tag_definitions[key]._replace(values=tuple(values))
        return self.with_tag_definitions(
            {**self.tag_definitions, key: updated_definition}
        )

    def drop_tag(self, key: str, event_time: datetime) -> "Governance":
        """Drop a tag definition and revoke ASSIGN on it. Assignments remain as ungoverned tags."""
        if key not in self.tag_definitions:
            return self
        tag_grant_log = filter_by_values(
            self.grant_log, securable_type="TAG", securable=key
        )
        revokes = rank_rows(
            get_active_grants(tag_grant_log, ["ASSIGN"]), ["principal"]
        ).select(
            (col("rank") + (_next_sequence_value(self.grant_log, "seq") - 1)).alias(
                "seq"
            ),
            timestamp_literal(event_time).alias("event_time"),
            lit(REVOKE).alias("operation"),
            *GRANT_KEY,
        )
        remaining_definitions = {
            name: definition
            for name, definition in self.tag_definitions.items()
            if name != key
        }
        return replace(
            self,
            grant_log=self.grant_log.unionByName(revokes),
            tag_definitions=remaining_definitions,
        )

    def set_tag(
        self, table: str, column: str | None, key: str, value: str | None
    ) -> "Governance":
        """Upsert a tag on a column, or on the table if ``column`` is None."""
        if key in self.tag_definitions:
            self._require_allowed(key, value)
        tag = (*table.split("."), column, key, value)
        return self.unset_tag(table, column, key)._with_rows("asset_tags", [tag])

    def unset_tag(self, table: str, column: str | None, key: str) -> "Governance":
        """Remove a tag, if present, from a column, or from the table if ``column`` is None."""
        matches_tag = (
            (build_full_name("catalog_name", "schema_name", "table_name") == table)
            & col("column_name").eqNullSafe(column)
            & (col("tag_name") == key)
        )
        return self._without("asset_tags", matches_tag)

    def create_policy(self, policy: Policy) -> "Governance":
        """Create a policy on a governed tag, replacing any with the same name and scope."""
        self._require_allowed(policy.tag_name, policy.tag_value)
        row = (
            _next_sequence_value(self.access_policies, "policy_id"),
            *astuple(policy),
        )
        return self.drop_policy(policy.name, policy.scope)._with_rows(
            "access_policies", [row]
        )

    def drop_policy(self, name: str, scope: str) -> "Governance":
        """Remove a policy without removing the tags it matches."""
        matches_policy = (col("policy_name") == name) & (col("scope_name") == scope)
        return self._without("access_policies", matches_policy)

    def share_table(self, share: str, table: str) -> "Governance":
        """Add a table to a share. A share exists only while it contains at least one table."""
        shares = col("share_names")
        updated_shares = array_union(coalesce(shares, array()), lit([share]))
        return self._with_entries(
            "share_names", when(_matches_table(table), updated_shares).otherwise(shares)
        )

    def drop_share(self, share: str) -> "Governance":
        """Remove all tables from a share."""
        return self._with_entries("share_names", array_remove("share_names", share))

    def _require_allowed(self, key: str, value: str | None) -> None:
        if (
            key not in self.tag_definitions
            or value not in self.tag_definitions[key].values
        ):
            raise TagValueNotAllowed(f"No governed tag allows {key} to be {value!r}")

    def _logged(self, events: Sequence[tuple]) -> "Governance":
        sequenced_events = enumerate(
            events, _next_sequence_value(self.grant_log, "seq")
        )
        return self._with_rows(
            "grant_log", [(seq, *event) for seq, event in sequenced_events]
        )

    def _with_entries(self, column: str, value: Column) -> "Governance":
        return replace(
            self, catalog_tables=self.catalog_tables.withColumn(column, value)
        )

    def _without(self, table_name: str, condition: Column) -> "Governance":
        return replace(
            self, **{table_name: getattr(self, table_name).filter(~condition)}
        )

    def _with_rows(self, table_name: str, rows: Sequence[Sequence]) -> "Governance":
        existing_df = getattr(self, table_name)
        new_df = create_literal_df(
            existing_df.sparkSession, rows, DECLARED_SCHEMAS[table_name]
        )
        return replace(self, **{table_name: existing_df.unionByName(new_df)})


def _matches_table(table: str) -> Column:
    return build_full_name(*TABLE_NAME_PARTS) == table


def _next_sequence_value(df: DataFrame, column: str) -> int:
    return (df.agg(F.max(column)).first()[0] or 0) + 1
