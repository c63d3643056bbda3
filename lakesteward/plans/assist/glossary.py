"""English and Japanese business terms supported in questions about the summary tables.

Each term's ``pattern`` is a regular expression matched against whole words of the lowercased question.
"""

from dataclasses import dataclass

from lakesteward import defaults


@dataclass(frozen=True)
class Measure:
    """A metric and its SQL aggregate. ``only_per`` restricts a non-additive measure to one grain."""

    name: str
    japanese_name: str
    pattern: str
    aggregate: str
    only_per: str | None = None


@dataclass(frozen=True)
class Dimension:
    """An attribute to group measures by. ``key`` distinguishes members that share a label."""

    name: str
    pattern: str
    label: str
    key: str | None = None
    is_numbered: bool = False


@dataclass(frozen=True)
class Subject:
    """A summary used to answer questions, named after the catalog table it represents."""

    table: str
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]


COUNT_PATTERN = "(?:many|number of|most|fewest)"
_QUANTITY_PATTERN = "quantity|quantities|units|数量"
_REVENUE = Measure(
    "net revenue",
    "純売上",
    "(net )?(revenues?|sales|turnover)|純?売上高?",
    "sum(net_revenue)",
)
_DEMAND = Measure(
    "quantity",
    "数量",
    f"{_QUANTITY_PATTERN}|ordered|deliver(s|ed)?|発注",
    "sum(total_quantity)",
)

CUSTOMERS = Subject(
    "order_analysis_summary",
    (
        Dimension("customer", "customers?|buyers?|顧客", "c_name", "c_custkey", True),
        Dimension("segment", "(market )?segments?|(市場)?セグメント", "c_mktsegment"),
        Dimension("nation", "nations?|country|countries|国", "nation"),
    ),
    (
        Measure(
            "buyers",
            "購入顧客数",
            f"{COUNT_PATTERN} (customers|buyers)|顧客数",
            "count(*)",
        ),
        _REVENUE,
        Measure(
            "orders",
            "受注件数",
            "orders|order count|(受注|注文)件?数",
            "sum(order_count)",
        ),
        Measure("quantity", "数量", _QUANTITY_PATTERN, "sum(total_quantity)"),
        Measure(
            "suppliers",
            "サプライヤー数",
            "suppliers|サプライヤー数?",
            "sum(distinct_suppliers)",
            only_per="customer",
        ),
        Measure(
            "parts",
            "部品数",
            "parts|部品数?",
            "sum(distinct_parts)",
            only_per="customer",
        ),
    ),
)

PARTS = Subject(
    "part",
    (
        Dimension("brand", "brands?|ブランド", "p_brand"),
        Dimension("part", "parts?|部品", "p_name", "p_partkey", True),
    ),
    (_REVENUE, _DEMAND),
)

SUPPLIERS = Subject(
    "supplier",
    (Dimension("supplier", "suppliers?|サプライヤー", "s_name", "s_suppkey", True),),
    (_REVENUE, _DEMAND),
)

MACHINES = Subject(
    "machine_health_summary",
    (
        Dimension("machine", "machines?|機械|設備", "machine_name", "machine_id", True),
        Dimension(
            "production line",
            "(production )?lines?|ライン",
            "production_line",
            "factory",
        ),
        Dimension("factory", "factory|factories|sites?|工場|建屋", "factory"),
        Dimension("status", "status|状態", "machine_status"),
    ),
    (
        Measure("machines", "台数", f"{COUNT_PATTERN} machines|台数", "count(*)"),
        Measure(
            "critical readings",
            "重大件数",
            "criticals?( readings?)?|重大",
            "sum(sensor_critical_count)",
        ),
        Measure(
            "warning readings",
            "警告件数",
            "warnings?( readings?)?|警告",
            "sum(sensor_warning_count)",
        ),
        Measure(
            "error events",
            "エラー件数",
            "errors?( events?)?|エラー",
            "sum(error_event_count)",
        ),
        Measure(
            "maintenance minutes",
            "メンテナンス時間(分)",
            "maintenance( minutes| time)?|downtime|(メンテナンス|保全)(時間)?",
            "sum(total_maintenance_minutes)",
        ),
        Measure(
            "pass rate (%)",
            "合格率(%)",
            "pass rates?|(?<!不)合格率",
            "round(try_divide(100.0 * sum(passed_inspection_count),"
            " sum(total_inspection_count)), 1)",
        ),
        Measure(
            "failed inspections",
            "不合格数",
            "failed inspections?|不合格数?",
            "sum(failed_inspection_count)",
        ),
        Measure("defects", "不良数", "defects?|不良数?", "sum(total_defect_count)"),
    ),
)

SUBJECTS = (CUSTOMERS, PARTS, SUPPLIERS, MACHINES)

# Sort direction terms: superlatives, vague qualifiers and words that imply ascending order.
SUPERLATIVE_PATTERN = (
    "most|least|fewest|highest|lowest|largest|biggest|smallest|longest|shortest|best|worst|top"
    "|bottom|最も|一番|ベスト|ワースト|上位|下位"
)
VAGUE_QUALIFIER_PATTERN = "(?<!how )(many|few|high|low|long|short)|(多|少な|高|低|長|短|大き|小さ|良|悪)[いく]"
DIRECTION_PATTERN = f"(?<!at )(?:{SUPERLATIVE_PATTERN}|{VAGUE_QUALIFIER_PATTERN})"
ASCENDING_PATTERN = (
    "low|lowest|least|few|fewest|smallest|short|shortest|bottom|低|少な|小さ|短|下位"
)

# Member filter and row limit terms. The {kind} placeholder takes the dimension patterns.
SELECTION_PATTERN = "which|who|with|どの"
HAVING = "have|has|had|with|ある"
BOTTOM_PATTERN = "bottom|下位"
RANKING_PATTERN = f"top|トップ|上位|{BOTTOM_PATTERN}"
ROW_LIMIT_PATTERN = (
    rf"(?:{RANKING_PATTERN}) ?(\d+)[件台社名]?"
    rf"|(?:which|the) (\d+)(?= (?:(?:{SUPERLATIVE_PATTERN}) )?(?:{{kind}}))"
)
NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
CLAUSE_SEPARATOR_PATTERN = r"\b(?:and|but)\b|,(?!\d)|、|かつ"

# Lower is better for these measures; higher is better for all others.
LOWER_IS_BETTER_MEASURES = (
    "critical readings",
    "warning readings",
    "error events",
    "maintenance minutes",
    "failed inspections",
    "defects",
)
BEST = "best|ベスト|良[いく]"
WORST = "worst|ワースト|悪[いく]"

# Site-defined thresholds for "many" and "low", keyed by (measure name, ascending).
THRESHOLDS = {
    ("error events", False): (">=", defaults.ERROR_COUNT_THRESHOLD),
    ("pass rate (%)", True): ("<=", defaults.LOW_PASS_RATE),
}

# Patterns for bounds on a measure, keyed by comparison operator.
_NUMBER_PATTERN = r"(\d+(?:,\d{3})*(?:\.\d+)?)%?"
_AMOUNT_PATTERN = rf"{_NUMBER_PATTERN}\s*[件回分個台社]?"
BOUND_PATTERNS = {
    ">= <=": rf"between {_NUMBER_PATTERN} to {_NUMBER_PATTERN}",
    ">": rf"(?:more than|over|above) {_NUMBER_PATTERN}|{_AMOUNT_PATTERN}(?:を超える|超)",
    ">=": rf"at least {_NUMBER_PATTERN}|{_AMOUNT_PATTERN}以上",
    "<": rf"(?:less than|fewer than|under|below) {_NUMBER_PATTERN}|{_AMOUNT_PATTERN}未満",
    "<=": rf"at most {_NUMBER_PATTERN}|{_AMOUNT_PATTERN}以下",
}

# Stop words that can be ignored once the other terms have been parsed.
STOP_WORD_PATTERN = (
    f"{SELECTION_PATTERN}|{HAVING}|how( many| much)?|number of|what|is|are|was|were|do|does|did|there"
    "|the|an?|of|in|for|from|by|per|each|every|all|total|show|list|me|our|buy|spent"
    "|ですか|ください|教えて|いくら|どこ|どれ|ごと|件数|合計|[別のはがをでに]"
)

# Detect Japanese by hiragana, since other scripts can appear in names within English questions.
HIRAGANA_PATTERN = "[ぁ-ん]"
