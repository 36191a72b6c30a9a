"""Helpers for normalizing free text and applying ordered classification rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's default trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    text = F.col(text) if isinstance(text, str) else text
    # Trimming a character set scans the whole string, so skip it when both ends are visible ASCII.
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = (F.least(text, last_byte) >= "!") & (
        F.greatest(text, last_byte) <= "~"
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with nulls. The feeds use both for missing values."""
    return F.nullif(text, F.lit(""))


def fill_empty(text: Column | str, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return F.coalesce(empty_to_null(text), F.lit(default))


def is_non_empty(col_name: str) -> Column:
    """Return whether a column is neither null nor empty. Never evaluates to null and supports predicate pushdown."""
    text = F.col(col_name)
    return text.isNotNull() & (text != "")


def normalize_identity(text: Column | str) -> Column:
    """Normalize an email, domain or tag for use as a join key: trim, lowercase and replace null with ''."""
    return null_to_empty(F.lower(strip(text)))


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) rules. Values can be literals or columns."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)
