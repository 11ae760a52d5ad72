"""Campaign scoping shared by the operators.

A *scope* is one campaign id, a list of ids, or ``None`` for every campaign.
Operators keep ``campaign_id`` on their rows so the same code serves one
campaign and all campaigns at once (then campaign is part of every grouping
and join key, never a driver-side loop).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Scope = int | Iterable[int] | None


def in_scope(c: Column | str, scope: Scope) -> Column:
    """Predicate keeping rows whose campaign is in ``scope``."""
    col = F.col(c) if isinstance(c, str) else c
    if scope is None:
        return F.lit(True)
    if isinstance(scope, int):
        return col == F.lit(scope)
    values = sorted(set(int(v) for v in scope))
    if not values:
        return F.lit(False)
    return col.isin(values)


def as_list(values: int | Iterable[int]) -> list[int]:
    return [int(values)] if isinstance(values, int) else [int(v) for v in values]
