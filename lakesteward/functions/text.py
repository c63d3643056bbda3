"""Text normalization and formatting."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    translate,
    trim,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def has_content(text: Column) -> Column:
    """Check for any character other than a space, tab or line break. Return false for null."""
    return coalesce(text.rlike(r"[^ \t\r\n]"), lit(False))


def normalize_statement(text: Column) -> Column:
    """Normalize the case and whitespace of a SQL statement so that repeated runs match."""
    return ascii_lower(trim(regexp_replace(text, r"[ \t\r\n]+", " ")))


def format_key_value(key: Column, value: Column) -> Column:
    """Format a pair as ``key=value``, treating a null value as an empty string."""
    return concat(key, lit("="), coalesce(value, lit("")))


def format_map(map_column: Column) -> Column:
    """Format a map as semicolon-separated ``key=value`` pairs, sorted by key."""
    pairs = transform(
        sort_array(map_entries(map_column)),
        lambda entry: format_key_value(entry.key, entry.value),
    )
    return array_join(pairs, ";")


def words(text: Column) -> Column:
    """Split a name or comment into lowercase alphanumeric tokens. Null yields an empty array."""
    camel_split = regexp_replace(coalesce(text, lit("")), r"(?<=[a-z])(?=[A-Z])", " ")
    return regexp_extract_all(ascii_lower(camel_split), lit(r"[\p{L}\p{N}]+"), 0)
