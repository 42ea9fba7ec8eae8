"""Ordered, exact-match recodes built from Spark's CASE expression.

Comparisons are case- and blank-sensitive, as the codes in the sources are; the
first rule that matches wins, and a row no rule matches gets ``default``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_NO_DEFAULT = object()


def first_match(rules: Sequence[tuple[Column, Column | str]], default=_NO_DEFAULT) -> Column:
    """CASE WHEN rule_1 THEN value_1 ... ELSE default END.

    ``default`` may be a column, a literal, or left out to give NULL.
    """
    if not rules:
        raise ValueError("a recode needs at least one rule")
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if default is _NO_DEFAULT:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def lookup(col: str | Column, bands: Iterable[tuple[str, Sequence[str]]], default=_NO_DEFAULT) -> Column:
    """Map each listed code to its band label: ``bands`` is (label, codes) in order."""
    c = F.col(col) if isinstance(col, str) else col
    return first_match([(c.isin(list(codes)), label) for label, codes in bands], default)
