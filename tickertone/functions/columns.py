"""Helpers for writing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_exprs(**expressions: str) -> list[Column]:
    """Return a column for each SQL expression, aliased to its keyword name."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An intermediate column doesn't guarantee this: Spark may inline it into a lambda and evaluate it per element.
    """
    return F.get(F.transform(F.array(value), body), 0)
