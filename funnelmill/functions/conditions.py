"""Helpers for combining predicates and building SQL ``IN`` conditions."""

import functools
import operator
from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Empty input evaluates to true."""
    return functools.reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR. Empty input evaluates to false."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


def is_in_values(expression: str, values: Collection[str] | Collection[int]) -> Column:
    """Check whether the SQL ``expression`` is in ``values``. Faster to build than ``isin`` for thousands of values."""
    literals = (
        sql_string_literal(value) if isinstance(value, str) else f"{value}L"
        for value in sorted(values)
    )
    return (
        F.expr(f"{expression} IN ({', '.join(literals)})") if values else F.lit(False)
    )


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
