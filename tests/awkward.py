"""Generate small random tables covering the edge cases their schemas allow.

All data is synthetic. Values are sampled from short lists so that ties, duplicates, nulls,
near-identical names and orphaned foreign keys occur frequently.
"""

from datetime import datetime
from decimal import Decimal
from itertools import product
from random import Random

from lakesteward import defaults
from lakesteward.plans.access.protections import POLICY_GROUPS
from lakesteward.plans.audit.activity import GOVERNANCE_ACTIONS
from lakesteward.plans.factory.model import SENSOR_LIMITS
from tests.support import Record, march

Tables = dict[str, list[Record]]

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = ("a", "A", "a ", "", " ", "工場　", "it's", "Ａ", "\U0001f3ed")
SEGMENTS = (
    "AUTOMOBILE",
    "AUTOMOBILE",
    "BUILDING",
    "MACHINERY",
    "automobile",
    "BUILDING ",
    None,
)
AMOUNTS = (1.005, 2.675, -0.005, 0.0, 17.0, 99.99, 1234.565, 1e16, float("nan"), None)

USERS = (
    *defaults.CUSTOMER_READERS,
    defaults.OPERATOR,
    "Analyst.One@corp.example",
    "9lives@corp.example",
    "山田@corp.example",
    "no-at-sign",
    "x" * 39 + ".y@corp.example",
    "",
)
GROUPS = (
    *POLICY_GROUPS,
    "Admins",
    "team_a",
    "team_b",
    "teamxc",
    defaults.ALL_USERS_GROUP,
)
PRINCIPALS = (*USERS, *GROUPS, "left@corp.example")

SCHEMAS = (
    "main.sales_hub",
    "main.sales1hub",
    "main.ws_ann",
    "main.wsxbob",
    "ext.public",
    "ext.pg_temp",
    "ext.my_factory_master",
    "ext.mart",
)
TABLES = (
    "customer",
    "supplier",
    "part",
    "order_analysis_summary",
    "ORDERS",
    "sensor_readings",
)
FULL_NAMES = tuple(f"{schema}.{table}" for schema, table in product(SCHEMAS, TABLES))
COLUMNS = ("c_acctbal", "c_mktsegment", "s_name", "p_partkey", "P_PARTKEY")
TAGS = (
    ("sensitivity", "confidential"),
    ("sensitivity", "confidential"),
    ("sensitivity", "public"),
    ("Sensitivity", "confidential"),
    ("domain", "procurement"),
    ("domain", "sales "),
    ("layer", None),
    ("note", ""),
)


def generate_edge_case_tables(seed: int) -> Tables:
    """Generate rows for all tables, keyed by table name."""
    rng = Random(seed)
    return (
        _generate_order_tables(rng)
        | _generate_factory_tables(rng)
        | _generate_catalog_tables(rng)
        | _generate_access_tables(rng)
        | _generate_log_tables(rng)
    )


def _random_timestamp(rng: Random) -> datetime:
    """Sample a timestamp from a coarse grid to produce ties and hit window boundaries exactly."""
    day = rng.choice((8, 9, 21, 22, 23, 28, 29, 30, 31))
    return march(day, rng.choice((0, 2, 3, 6, 23)), rng.choice((0, 0, 30, 30.001)))


def _with_duplicates(rng: Random, rows: list) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _generate_order_tables(rng: Random) -> Tables:
    choice = rng.choice

    def random_key(key_count: int) -> int | None:
        return choice((0, 0, 0, None, key_count + 1, *range(key_count)))

    dates = (
        datetime(1999, 1, 1),
        defaults.NEW_ORDERS_SINCE,
        datetime(2001, 1, 1),
        None,
    )
    discounts = (0.0, 0.1, 0.055, 0.11, -0.01, float("nan"), None)
    line_items = [
        (
            random_key(50),
            random_key(14),
            random_key(6),
            choice((1, 2, None)),
            *rng.choices(AMOUNTS, k=2),
            choice(discounts),
        )
        for _ in range(150)
    ]
    return {
        "region": [(key, f"region {key}") for key in range(2)],
        "nation": [(key, choice(EDGE_CASE_STRINGS), random_key(2)) for key in range(9)],
        "supplier": [
            (key, choice(EDGE_CASE_STRINGS), random_key(9), choice(AMOUNTS))
            for key in range(6)
        ],
        "part": [(key, choice((*EDGE_CASE_STRINGS, None))) for key in range(14)],
        "customer": [
            (
                key,
                choice((*EDGE_CASE_STRINGS, None)),
                random_key(9),
                choice(AMOUNTS),
                choice(SEGMENTS),
            )
            for key in range(30)
        ],
        "orders": [
            (key, random_key(30), choice(("O", "F", "p", None)), 1.0, choice(dates))
            for key in range(50)
        ],
        "lineitem": _with_duplicates(rng, line_items),
    }


def _generate_factory_tables(rng: Random) -> Tables:
    choice = rng.choice

    def random_machine_id() -> int:
        return choice((1, 1, 1, 2, 3, 4, 5, 6, 99, -7))

    boundary_values = "-0.01 0.5 4 4.5 4.51 5 9 10 30 75 85 95 4500 99999999.99"
    values = (None, *map(Decimal, boundary_values.split()))
    statuses = (
        "normal",
        "warning",
        "critical",
        "critical",
        "Critical",
        "critical ",
        None,
    )
    event_types = (
        "start",
        "stop",
        "start",
        "stop",
        "error",
        "maintenance",
        "Error",
        "e" * 31,
    )
    results = ("pass", "pass", "fail", "warning", "PASS", "r" * 21)
    readings = [
        (
            rng.randrange(-5, 300) * choice((1, 2**33)),
            rng.randrange(9),
            random_machine_id(),
            _random_timestamp(rng),
        )
        + (choice(values), choice((*statuses, "\U0001f3ed" * 20, "s" * 20 + " ")))
        for _ in range(400)
    ]
    events = [
        (
            rng.randrange(150),
            random_machine_id(),
            choice(event_types),
            _random_timestamp(rng),
            choice((None, -5, 30, 2**31 - 1)),
        )
        + (choice((*EDGE_CASE_STRINGS, None, "d" * 201)),)
        for _ in range(200)
    ]
    inspections = [
        (
            rng.randrange(90),
            random_machine_id(),
            choice((*EDGE_CASE_STRINGS, None)),
            _random_timestamp(rng),
            choice(results),
        )
        + (choice((0, 0, 3, -1, None)), choice((*EDGE_CASE_STRINGS, None, "n" * 501)))
        for _ in range(100)
    ]
    return {
        "machines": [
            (machine_id, *rng.choices(EDGE_CASE_STRINGS, k=4))
            for machine_id in range(1, 10)
        ],
        "sensors": [
            (
                sensor_id,
                choice(EDGE_CASE_STRINGS),
                sensor_type,
                *rng.choices(EDGE_CASE_STRINGS, k=3),
            )
            for sensor_id, sensor_type in enumerate(
                (*SENSOR_LIMITS, "current", "Pressure")
            )
        ],
        "sensor_readings": _with_duplicates(rng, readings),
        "production_events": [
            *_with_duplicates(rng, events),
            (500, 7, "maintenance", march(2)),
        ],
        "quality_inspections": _with_duplicates(rng, inspections),
    }


def _generate_catalog_tables(rng: Random) -> Tables:
    choice = rng.choice
    comments = (None, "", " \t\r\n", "　", "Described", "残高")
    shares = (None, [], [None], ["north"], ["north", "north", "south"], ["east", None])

    def build_catalog_entry(name: str) -> tuple:
        columns = [
            (column, choice(("string", None)), choice(comments))
            for column in rng.sample(COLUMNS, rng.randrange(len(COLUMNS) + 1))
        ]
        return (
            *name.split("."),
            choice(("MANAGED", "VIEW", "FOREIGN")),
            choice(("parquet", None)),
            *rng.choices(PRINCIPALS, k=3),
            choice((True, False)),
            choice(comments),
            choice(shares),
            choice((columns, columns, columns, None)),
        )

    tags = {
        (name, column, key): value
        for name, column in product(FULL_NAMES, (None, None, *COLUMNS))
        for key, value in rng.sample(TAGS, rng.randrange(3))
    }
    tags[defaults.CUSTOMER_TABLE, "c_mktsegment", "domain"] = "sales"
    registered_tables = FULL_NAMES[:4] + tuple(rng.sample(FULL_NAMES[4:], 34))
    return {
        "catalog_tables": [build_catalog_entry(name) for name in registered_tables],
        "asset_tags": [
            (*key[0].split("."), *key[1:], value) for key, value in tags.items()
        ],
    }


def _generate_access_tables(rng: Random) -> Tables:
    choice = rng.choice
    securables = {
        "CATALOG": ("main", "ext", "main.sales_hub"),
        "SCHEMA": (*SCHEMAS, "system.access", "main"),
        "TABLE": (*FULL_NAMES, "main.sales_hub"),
        "TAG": ("domain",),
    }
    privileges = ("SELECT", "SELECT", "USE CATALOG", "USE SCHEMA", "ASSIGN", None)
    operations = ("GRANT", "GRANT", "GRANT", "GRANT", "REVOKE", "REVOKE ALL", "grant")
    changes = [
        (
            choice(operations),
            choice(PRINCIPALS),
            choice(privileges),
            securable_type,
            choice(securables[securable_type]),
        )
        for securable_type in rng.choices(list(securables), (4, 4, 3, 1), k=400)
    ]
    changes += [
        (
            choice(operations),
            choice((defaults.RECIPIENT, "partner_beta")),
            "SELECT",
            "SHARE",
            share,
        )
        for share in rng.choices(("north", "south", "west"), k=10)
    ]
    changes += [
        ("GRANT", defaults.RECIPIENT, "SELECT", "SHARE", "north"),
        *(
            ("GRANT", "sales_automobile", privilege, "CATALOG", "main")
            for privilege in privileges[1:4]
        ),
    ]
    members = [(user, choice(GROUPS[2:])) for user in USERS * 2]
    members += [(defaults.STEWARD, "admins"), (defaults.ANALYST, "sales_automobile")]
    policies = [
        (
            policy_id,
            "policy",
            choice(("main", "gone", *SCHEMAS[:3], *FULL_NAMES[:2])),
            policy_type,
            *tag,
        )
        + (rng.choices((*PRINCIPALS, None), k=choice((0, 5, 12))),)
        + (choice((None, [], [None], rng.choices(PRINCIPALS, k=2))),)
        for policy_id, (policy_type, tag) in enumerate(
            [("MASK", choice(TAGS[:5])) for _ in range(8)]
            + [("FILTER", ("domain", "sales"))] * 4
        )
    ]
    grant_log = [
        (3 * seq, _random_timestamp(rng), *change) for seq, change in enumerate(changes)
    ]
    return {
        "group_members": _with_duplicates(rng, members),
        "access_policies": policies,
        "grant_log": _with_duplicates(rng, grant_log),
    }


def _generate_log_tables(rng: Random) -> Tables:
    choice = rng.choice
    actions = (
        *GOVERNANCE_ACTIONS,
        *["getTable", "submitQuery", "requestTagChange"] * 4,
    )
    param_values = {
        "full_name_arg": (
            *FULL_NAMES[:30],
            "MAIN.sales_hub.customer",
            "main",
            "a.b.c.d",
            "",
            None,
        ),
        "table_full_name": (*FULL_NAMES[:4], None),
        "statement_text": (
            "SELECT 1",
            " select\t1\r\n",
            "select É",
            "select é",
            " \n",
            "x",
            None,
        ),
        "join_columns": ("a,b", " a , a,,", "A,\tb", "c,d,e", "", None),
        "operation": ("SET", "SET", "SET", "UNSET", "set", None),
        "column_name": (*COLUMNS[:2], None),
        "tag_name": ("sensitivity", "domain", "note", None),
        "tag_value": ("confidential", "sales", "Confidential", "", None),
    }

    def build_audit_event(
        event_id: int,
        event_time: datetime,
        user: str | None,
        action: str,
        request_params: dict,
    ) -> tuple:
        identity = choice((None, *[(user,)] * 20))
        service = choice(("catalog", "catalog", "Catalog"))
        entries = choice((None, [], *[list(request_params.items())] * 20))
        return (
            event_id,
            event_time,
            event_time.date(),
            identity,
            service,
            action,
            entries,
        )

    def random_request_params() -> dict:
        return {
            key: choice(param_values[key]) for key in rng.sample(list(param_values), 7)
        }

    audit_events = [
        build_audit_event(
            event_id,
            _random_timestamp(rng),
            choice((*USERS, "stranger", None)),
            choice(actions),
            random_request_params(),
        )
        for event_id in range(900)
    ]
    audit_events += [
        build_audit_event(
            event_id, march(12), defaults.ANALYST, "getTable", {"full_name_arg": name}
        )
        for event_id, name in enumerate(FULL_NAMES[:36], start=1000)
    ]

    def build_lineage_event() -> tuple:
        # Most edges point a few tables forward in the list; the rest create cycles.
        source_index = rng.randrange(len(FULL_NAMES) - 3)
        offset = choice((0, 1, 1, 1, 2, 3) if source_index < 20 else (-2, -1, 1, 2))
        endpoints = (
            choice((None, *[FULL_NAMES[index]] * 9))
            for index in (source_index, source_index + offset)
        )
        columns = choice(
            ((None, None), (None, COLUMNS[0]), *product(COLUMNS[:2], repeat=2))
        )
        return (
            *endpoints,
            _random_timestamp(rng),
            *columns,
            choice((*EDGE_CASE_STRINGS, None)),
        )

    lineage_events = [build_lineage_event() for _ in range(170)]
    lineage_events += [
        (
            choice((*EDGE_CASE_STRINGS, None)),
            defaults.ORDER_SUMMARY_TABLE,
            _random_timestamp(rng),
        )
        for _ in range(25)
    ]
    lineage_events.append(
        (defaults.CUSTOMER_TABLE, FULL_NAMES[22], _random_timestamp(rng), *COLUMNS[:2])
    )
    return {
        "audit_log": _with_duplicates(rng, audit_events),
        "lineage_log": _with_duplicates(rng, lineage_events),
    }
