"""Column expressions, compared with exact Python arithmetic and with worked examples."""

from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from random import Random

from pyspark.sql.functions import col

from lakesteward.functions import names, numbers, text, times
from lakesteward.sources.dataset import create_literal_df
from tests.support import march


def evaluate(spark, expression, values, data_type="string") -> list:
    df = create_literal_df(spark, [(value,) for value in values], f"x {data_type}")
    return [result for (result,) in df.select(expression).collect()]


def round_half_up(value: Decimal) -> Decimal:
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_as_money_rounds_from_shortest_decimal_representation(spark):
    rng = Random(0)
    amounts = [
        1.005,
        2.675,
        -0.005,
        0.1 + 0.2,
        9_999_999_999_999.99,
        123_456_789_012_345.6,
    ]
    amounts += [
        round(rng.uniform(-1e6, 1e6), rng.choice((2, 3, 9))) for _ in range(500)
    ]
    expected = [round_half_up(Decimal(repr(amount))) for amount in amounts]
    assert evaluate(spark, numbers.as_money("x"), amounts, "double") == expected


def test_as_money_returns_null_for_unrepresentable_values(spark):
    amounts = [1e16, -1e300, float("inf"), float("nan"), None]
    assert evaluate(spark, numbers.as_money("x"), amounts, "double") == [None] * 5


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    pairs = [(1, 8), (-1, 8), (2, 3), (4_999_999_999, 10**12), (0, 5)]
    ratio = numbers.rounded_ratio(col("x")[0], col("x")[1], 2)
    expected = [float(round_half_up(Decimal(total) / count)) for total, count in pairs]
    assert evaluate(spark, ratio, [*pairs, (1, 0)], "array<bigint>") == [
        *expected,
        None,
    ]


def test_email_to_identifier(spark):
    # Synthetic email addresses.
    cases = {
        "Ann.Lee+x@corp.example": "ann_lee_x",
        "_9lives_@corp.example": "u9lives",
        "山田@corp.example": "shared",
        "no at sign": "no_at_sign",
        "a@b@c": "a",
        "x" * 39 + ".y@corp.example": "x" * 39 + "_",
    }
    assert evaluate(spark, names.email_to_identifier(col("x")), cases) == list(
        cases.values()
    )


def test_get_ancestor_names(spark):
    cases = {"a.b.c": ["a", "a.b"], "a": [], "a.": ["a"], "a..c.d": ["a", "a.", "a..c"]}
    assert evaluate(spark, names.get_ancestor_names(col("x")), cases) == list(
        cases.values()
    )


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    value = "it's `a` \\ 工場 ${spark.app.name} {x}"
    result_df = spark.sql(
        f"SELECT {names.quote_string_literal(value)} AS {names.quote_identifier('a`b.c')}"
    )
    assert result_df.first().asDict() == {"a`b.c": value}


def test_normalize_statement_changes_only_ascii_case_and_whitespace(spark):
    cases = {" SELECT\t*\r\n FROM É ": "select * from É", "a　b": "a　b", " \n": ""}
    assert evaluate(spark, text.normalize_statement(col("x")), cases) == list(
        cases.values()
    )


def test_format_map_sorts_by_key(spark):
    maps = [[("b", "1"), ("a", None), ("a=", "x")], [], None]
    formatted = evaluate(spark, text.format_map(col("x")), maps, "map<string,string>")
    assert formatted == ["a=;a==x;b=1", "", None]


def test_words_tokenizes_identifiers(spark):
    cases = {
        "custAcct_no2": ["cust", "acct", "no2"],
        "口座 残高": ["口座", "残高"],
        None: [],
    }
    assert evaluate(spark, text.words(col("x")), cases) == list(cases.values())


def test_period_number_ignores_session_time_zone_dst_gap(spark):
    timestamps = [march(9, hours) for hours in (1.5, 2.5, 3.5)]
    time_col = col("x")
    hours = evaluate(
        spark,
        times.period_number(time_col, timedelta(hours=1)),
        timestamps,
        "timestamp_ntz",
    )
    assert [hour % 24 for hour in hours] == [1, 2, 3]
