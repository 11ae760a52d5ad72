"""Conditional labels: source resolution, cutoff classification, zero filling."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

BEFORE_FILING = "Before Filing"
AFTER_FILING = "After Filing"
SOURCE_NOTE = "auth_card"
SOURCE_ADDED = "added_to_AB_date"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def case_when(branches: Sequence[tuple[Column, object]], otherwise: object = None) -> Column:
    """Searched CASE: the first true condition's value, else ``otherwise``."""
    if not branches:
        raise ValueError("case_when needs at least one branch")
    expr = None
    for cond, value in branches:
        value_col = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value_col) if expr is None else expr.when(cond, value_col)
    if otherwise is None:
        return expr
    return expr.otherwise(otherwise if isinstance(otherwise, Column) else F.lit(otherwise))


def resolve_with_source(choices: Sequence[tuple[str, ColumnOrName]]) -> tuple[Column, Column]:
    """The first non-NULL choice and the label of the choice it came from.

    The label of the last choice is used whenever no earlier choice is
    present, even if the last value is NULL too.
    """
    if not choices:
        raise ValueError("resolve_with_source needs at least one choice")
    value = F.coalesce(*[_col(c) for _, c in choices]) if len(choices) > 1 else _col(choices[0][1])
    label = case_when(
        [(_col(c).isNotNull(), name) for name, c in choices[:-1]], otherwise=choices[-1][0]
    ) if len(choices) > 1 else F.lit(choices[0][0])
    return value, label


def classify_by_cutoff(
    c: ColumnOrName,
    cutoff: str | _dt.date,
    before: str = BEFORE_FILING,
    after: str = AFTER_FILING,
) -> Column:
    """``before`` when the date is strictly earlier than ``cutoff``, else ``after``.

    A date equal to the cutoff, and a NULL date, are ``after``.
    """
    cutoff_value = cutoff if isinstance(cutoff, _dt.date) else _dt.date.fromisoformat(cutoff)
    return F.when(_col(c) < F.lit(cutoff_value), before).otherwise(after)


def zero_fill(c: ColumnOrName) -> Column:
    """A count that is 0 instead of NULL (after an outer join)."""
    return F.coalesce(_col(c), F.lit(0).cast("bigint"))
