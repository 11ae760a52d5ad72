"""Column expressions that normalize and display person names.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c: ColumnOrName) -> Column:
    """Lower-case by Unicode rules after removing leading and trailing spaces."""
    return F.lower(F.trim(_col(c)))


def letters_only(c: ColumnOrName) -> Column:
    """Delete every character that is not one of the 26 lower-case ASCII letters.

    Upper-case and accented letters, digits, spaces, punctuation and other
    scripts are deleted, not folded; NULL stays NULL.
    """
    return F.regexp_replace(_col(c), "[^a-z]", "")


def normalize_part(c: ColumnOrName) -> Column:
    """One name part as used in matching keys: lower, trim, then letters only."""
    return letters_only(lower_trim(c))


def simplified_name(*parts: ColumnOrName) -> Column:
    """Concatenate normalized parts; NULL as soon as any part is NULL."""
    return F.concat(*[normalize_part(p) for p in parts])


def display_key(sep: str, *cols: ColumnOrName) -> Column:
    """Join values with ``sep``, skipping NULLs and keeping empty strings.

    Non-string values (an entity id) are rendered as text; all-NULL gives ''.
    """
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])
