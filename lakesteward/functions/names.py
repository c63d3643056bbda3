"""Helpers for three-level object names and for quoting SQL identifiers and string literals."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_repeat,
    btrim,
    call_function,
    concat,
    concat_ws,
    lit,
    regexp_count,
    regexp_replace,
    substring,
    substring_index,
    transform,
    when,
)

from lakesteward.functions.text import ascii_lower

MAX_IDENTIFIER_LENGTH = 40


def build_full_name(*parts: str | Column) -> Column:
    """Concatenate name columns into ``catalog.schema`` or ``catalog.schema.table``."""
    return concat_ws(".", *parts)


def extract_catalog(full_name: str | Column) -> Column:
    """Extract the catalog from a fully qualified schema or table name."""
    return substring_index(full_name, ".", 1)


def extract_schema(full_name: str | Column) -> Column:
    """Extract ``catalog.schema`` from a fully qualified schema or table name."""
    return substring_index(full_name, ".", 2)


def get_ancestor_names(name: Column) -> Column:
    """Return the ancestors of a dotted name, e.g. ``a`` and ``a.b`` for ``a.b.c``."""
    dot_count = regexp_count(name, lit(r"\."))
    return transform(
        array_repeat(name, dot_count),
        lambda full_name, index: call_function(
            "substring_index", full_name, lit("."), index + 1
        ),
    )


def email_to_identifier(email: Column) -> Column:
    """Derive a short ASCII identifier from the local part of an email address."""
    sanitized = regexp_replace(substring_index(email, "@", 1), "[^A-Za-z0-9]+", "_")
    normalized = ascii_lower(btrim(sanitized, lit("_")))
    identifier = (
        when(normalized == "", "shared")
        .when(normalized.rlike("^[0-9]"), concat(lit("u"), normalized))
        .otherwise(normalized)
    )
    return substring(identifier, 1, MAX_IDENTIFIER_LENGTH)


def quote_identifier(*parts: str) -> str:
    """Build a backtick-quoted, optionally qualified Spark SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_string_literal(text: str) -> str:
    """Quote text as a Spark SQL string literal, for statements that can't be parameterized."""
    # Escape "${name}" because Spark applies variable substitution even inside quotes.
    escaped = text.replace("\\", r"\\").replace("'", r"\'").replace("${", r"$\{")
    return f"'{escaped}'"
