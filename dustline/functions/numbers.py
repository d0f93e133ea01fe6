"""Numeric parsing and comparison. Missing measurements are always null, never NaN or infinite."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from dustline.functions.sql import literal

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

# Measurements within this tolerance are treated as equal, to allow for rounding in unit conversions.
COMPARISON_TOLERANCE = 1e-6


def _finite_or_null_sql(value: str) -> str:
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null so that they do not propagate through aggregates."""
    return expr(_finite_or_null_sql(value))


def _parse_decimal_sql(text: str) -> str:
    return f"double(IF({text} RLIKE {literal(_DECIMAL_PATTERN)}, {text}, NULL))"


def parse_number(text: str) -> Column:
    """Parse a decimal string as a finite double. Anything else, such as ``None`` or ``<1``, becomes null."""
    return finite_or_null(_parse_decimal_sql(text))


def parse_numbers(texts: str) -> Column:
    """Apply ``parse_number`` to each element of an array.

    Parsing a dozen separate columns would generate a method too large for the JVM to compile.
    """
    return expr(
        f"transform(transform({texts}, text -> {_parse_decimal_sql('text')}), number -> {_finite_or_null_sql('number')})"
    )


def ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio of two concentrations, or null if the denominator is not positive."""
    return expr(f"IF(({denominator}) > 0, ({numerator}) / ({denominator}), NULL)")


def any_mismatch(*pairs: tuple[str, str]) -> Column:
    """Return true if any pair has exactly one null or differs by more than ``COMPARISON_TOLERANCE``."""
    mismatch_conditions = (
        f"coalesce(abs({a} - {b}) > {COMPARISON_TOLERANCE}, isnull({a}) != isnull({b}))"
        for a, b in pairs
    )
    return expr(" OR ".join(mismatch_conditions))
