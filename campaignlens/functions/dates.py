"""Date expressions: timestamps to dates, note text to dates, week starts, spines."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Accepted shapes of a date written in a note, after trimming spaces:
# year-month-day and month/day/year, with a four-digit year and one- or
# two-digit month and day. Each pair is (shape check, Spark datetime pattern).
NOTE_DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "y-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/y"),
)

ON_BAD_DATE = ("raise", "null")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_value(value: str | _dt.date | None) -> _dt.date | None:
    if value is None or isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


@dataclass(frozen=True)
class ReportPeriod:
    """The calendar of a weekly report: Mondays from ``first_monday`` through ``end``."""

    start: _dt.date
    end: _dt.date

    @property
    def first_monday(self) -> _dt.date:
        """The Monday on or before ``start``: the first week of the calendar."""
        return self.start - _dt.timedelta(days=self.start.weekday())

    def in_calendar(self, week: ColumnOrName) -> Column:
        """True for a week start that is one of the calendar's Mondays."""
        w = _col(week)
        return (w >= F.lit(self.first_monday)) & (w <= F.lit(self.end))


def report_period(start_date: str | _dt.date, as_of: str | _dt.date | None = None) -> ReportPeriod:
    """The report period from ``start_date`` to ``as_of`` (today when not given)."""
    return ReportPeriod(to_date_value(start_date), to_date_value(as_of) or _dt.date.today())


def timestamp_to_date(c: ColumnOrName) -> Column:
    """Calendar date of a wall-clock timestamp (no time-zone shift for NTZ)."""
    return F.to_date(_col(c))


def week_start(c: ColumnOrName) -> Column:
    """The Monday on or before the date of ``c``; weeks run Monday to Sunday."""
    return F.trunc(F.to_date(_col(c)), "week")


def parse_note_date(text: ColumnOrName, formats=NOTE_DATE_FORMATS) -> Column:
    """Read note text as a date, or NULL when it is not one of ``formats``.

    The shape is checked first so that two-digit years, trailing times and
    other partial matches are rejected; ``try_to_date`` then rejects dates
    that do not exist (month 13, February 30).
    """
    trimmed = F.trim(_col(text))
    parsed = None
    for shape, pattern in formats:
        one = F.when(trimmed.rlike(shape), F.try_to_date(trimmed, pattern))
        parsed = one if parsed is None else F.coalesce(parsed, one)
    return parsed


def note_to_date(
    text: ColumnOrName,
    on_bad_date: str = "raise",
    context: list[ColumnOrName] | None = None,
    formats=NOTE_DATE_FORMATS,
) -> Column:
    """Read note text as a date; non-NULL text that is not a date raises or is NULL.

    ``context`` names columns put into the error message. Pass at least one
    column from the other side of the join that scopes the notes (for example
    the logbook row's ``tag_id``): the expression then depends on both sides,
    so Catalyst cannot evaluate it below the join, and only notes that are
    really in scope can fail the job.
    """
    if on_bad_date not in ON_BAD_DATE:
        raise ValueError(f"on_bad_date must be one of {ON_BAD_DATE}, got {on_bad_date!r}")
    text_col = _col(text)
    parsed = parse_note_date(text_col, formats)
    if on_bad_date == "null":
        return parsed
    parts = [F.lit("unreadable date in note text '"), text_col, F.lit("'")]
    for c in context or []:
        parts += [F.lit(" "), F.lit(c if isinstance(c, str) else "value"), F.lit("="),
                  _col(c).cast("string")]
    message = F.concat_ws("", *parts)
    return F.when(text_col.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def week_spine(
    spark: SparkSession, start_date: str | _dt.date, as_of: str | _dt.date | None = None
) -> DataFrame:
    """One row per Monday from the week of ``start_date`` through ``as_of``.

    ``as_of`` defaults to today. No rows when that first Monday is after
    ``as_of``. The series is generated from literals inside one row, so it
    costs no scan.
    """
    period = report_period(start_date, as_of)
    return spark.range(1).select(week_dates(F.lit(period.start), F.lit(period.end)).alias("week_start"))


def week_dates(start: Column, end: Column) -> Column:
    """Generator: each Monday from the week of ``start`` through ``end``."""
    lo = F.trunc(start, "week")
    return F.explode(
        F.when(lo <= end, F.sequence(lo, end, F.expr("INTERVAL 7 DAYS")))
    )
