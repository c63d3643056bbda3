"""Exact arithmetic, so that totals don't depend on how rows are partitioned."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, nullif, rint, when
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(18,2)"


def as_money(column_name: str) -> Column:
    """Cast a column to ``MONEY_TYPE``, rounding half away from zero. Return null on overflow.

    Casting a double to decimal goes through a string, which is slow. Most amounts are already
    whole cents, and below 1e15 cents those can be converted exactly with arithmetic.
    """
    value = col(column_name)
    cents = rint(value.cast("double") * 100)
    is_whole_cents = (cents / 100 == value) & (F.abs(cents) < 1e15)
    exact_amount = cents.cast("bigint").cast("decimal(15,0)") * lit(Decimal("0.01"))
    return when(is_whole_cents, exact_amount.cast(MONEY_TYPE)).otherwise(
        value.try_cast(MONEY_TYPE)
    )


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int
) -> Column:
    """Divide an exact numeric value by a count, rounding once, half away from zero.

    Integer division avoids double rounding: decimal division rounds the quotient before ``round``
    is applied, which can turn a value just below a tie into a tie. Return null for a zero count.
    """
    scale = 10**decimal_places
    divisor = nullif(denominator, lit(0))
    scaled_ratio = call_function(
        "div", F.abs(numerator) * (2 * scale) + divisor, divisor * 2
    )
    return when(numerator < 0, -scaled_ratio).otherwise(scaled_ratio) / scale


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for charting. Use as the last step of a report."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, for counts maintained as sums."""
    return when(condition, 1).otherwise(0).cast("bigint")
