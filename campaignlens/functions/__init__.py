"""Column functions used by the operators and reports."""

from campaignlens.functions.dates import (
    NOTE_DATE_FORMATS,
    note_to_date,
    parse_note_date,
    report_period,
    timestamp_to_date,
    week_dates,
    week_spine,
    week_start,
)
from campaignlens.functions.labels import (
    AFTER_FILING,
    BEFORE_FILING,
    SOURCE_ADDED,
    SOURCE_NOTE,
    case_when,
    classify_by_cutoff,
    resolve_with_source,
    zero_fill,
)
from campaignlens.functions.names import (
    display_key,
    letters_only,
    lower_trim,
    normalize_part,
    simplified_name,
)

__all__ = [
    "AFTER_FILING",
    "BEFORE_FILING",
    "NOTE_DATE_FORMATS",
    "SOURCE_ADDED",
    "SOURCE_NOTE",
    "case_when",
    "classify_by_cutoff",
    "display_key",
    "letters_only",
    "lower_trim",
    "normalize_part",
    "note_to_date",
    "parse_note_date",
    "report_period",
    "resolve_with_source",
    "simplified_name",
    "timestamp_to_date",
    "week_dates",
    "week_spine",
    "week_start",
    "zero_fill",
]
