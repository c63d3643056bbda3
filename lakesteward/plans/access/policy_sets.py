"""Apply a declarative configuration of tags, functions and policies to a table."""

from collections.abc import Mapping

from lakesteward import defaults
from lakesteward.plans.access.governance import Governance, Policy
from lakesteward.plans.access.policies import FILTER, MASK
from lakesteward.plans.access.protections import create_policy_function
from lakesteward.sources.workspace import Workspace

INSPECTION_TAGS = {
    "defect_count": {"sensitivity": "confidential"},
    "notes": {"sensitivity": "confidential"},
    "inspector_name": {"sensitivity": "internal"},
    "result": {"domain": "procurement"},
}

# SQL expressions that can reference ``value`` (the bound column as a string) and ``reader_groups``.
INSPECTION_MASKS = {"to_null": "NULL", "initial_only": "left(value, 1) || '***'"}
INSPECTION_FILTERS = {"passes_only": "value <=> 'pass'"}

INSPECTION_POLICIES = {
    "hide_confidential": {
        "function": "to_null",
        "tag": ("sensitivity", "confidential"),
        "to": (defaults.ALL_USERS_GROUP,),
    },
    "shorten_internal": {
        "function": "initial_only",
        "tag": ("sensitivity", "internal"),
        "to": (defaults.ALL_USERS_GROUP,),
    },
    "show_passes": {
        "function": "passes_only",
        "tag": ("domain", "procurement"),
        "to": (defaults.ALL_USERS_GROUP,),
        "except": (defaults.SERVICE_USER,),
    },
}


def protect_table(
    state: Governance,
    table: str,
    tags: Mapping[str, Mapping[str, str]],
    masks: Mapping[str, str],
    filters: Mapping[str, str],
    policies: Mapping[str, Mapping],
    workspace: Workspace,
) -> Governance:
    """Create the SQL functions, column tags and policies, and save them to the workspace."""
    functions = {
        name: (
            policy_type,
            create_policy_function(
                workspace.spark, name, body, policy_type == FILTER, workspace
            ),
        )
        for policy_type, bodies in ((MASK, masks), (FILTER, filters))
        for name, body in bodies.items()
    }
    for column, column_tags in tags.items():
        for key, value in column_tags.items():
            state = state.set_tag(table, column, key, value)
    for name, policy in policies.items():
        policy_type, function = functions[policy["function"]]
        policy_args = *policy["tag"], policy["to"], policy.get("except", ())
        state = state.create_policy(
            Policy(name, table, policy_type, *policy_args, function)
        )
    return state.store(workspace)
