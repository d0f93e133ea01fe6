"""Helpers for building SQL expressions safely."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, expr, inline, struct


def literal(text: str) -> str:
    """Quote ``text`` as an SQL string literal, escaped to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Build a comma-separated list of string literals for an ``IN (...)`` clause."""
    return ", ".join(literal(value) for value in values)


def quoted(name: str) -> str:
    """Quote ``name`` as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to columns, so ``agg`` can be used like ``selectExpr``."""
    return [expr(expression) for expression in expressions]


def mean_aggregates(columns: Iterable[str]) -> list[Column]:
    """Build a mean aggregate for each column, aliased to the original column name."""
    return exprs(*(f"avg({quoted(name)}) AS {quoted(name)}" for name in columns))


def any_not_null(columns: Iterable[str]) -> Column:
    """Return true where at least one of the columns is not null."""
    return expr(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def is_in(text: str, values: Sequence[str]) -> Column:
    """Build the equivalent of ``Column.isin`` for strings, using a single JVM call for any number of values."""
    return expr(f"({text}) IN ({literals(values)})" if values else "false")


def pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive ``select`` columns in a generator so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression everywhere the filter references it.
    Spark never pushes a filter below the generator that produces the column.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
