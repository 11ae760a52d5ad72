"""Column functions on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from campaignlens.functions import (
    case_when,
    classify_by_cutoff,
    display_key,
    letters_only,
    lower_trim,
    note_to_date,
    parse_note_date,
    report_period,
    resolve_with_source,
    simplified_name,
    timestamp_to_date,
    week_spine,
    week_start,
    zero_fill,
)

D = _dt.date


def _one_column(spark, values, ddl="v STRING"):
    return spark.createDataFrame([(v,) for v in values], ddl)


NOTE_CASES = [
    ("2024-08-05", D(2024, 8, 5)),
    ("2024-8-5", D(2024, 8, 5)),
    ("8/5/2024", D(2024, 8, 5)),
    ("08/05/2024", D(2024, 8, 5)),
    ("  2024-08-05  ", D(2024, 8, 5)),
    ("8/5/24", None),
    ("2024-08-05 10:30", None),
    ("2024-08-05T10:30:00", None),
    ("soon", None),
    ("N/A", None),
    ("31/12/2024", None),
    ("2024-13-40", None),
    ("2023-02-29", None),
    ("2024-02-29", D(2024, 2, 29)),
    ("", None),
    (None, None),
    ("１２/０５/２０２４", None),
]


def test_parse_note_date(spark):
    df = _one_column(spark, [t for t, _ in NOTE_CASES])
    got = [r[0] for r in df.select(parse_note_date("v")).collect()]
    assert got == [d for _, d in NOTE_CASES]


def test_note_to_date_null_mode_never_fails(spark):
    df = _one_column(spark, [t for t, _ in NOTE_CASES])
    got = [r[0] for r in df.select(note_to_date("v", on_bad_date="null")).collect()]
    assert got == [d for _, d in NOTE_CASES]


def test_note_to_date_raises_on_bad_text_only(spark):
    ok = _one_column(spark, ["2024-08-05", None, "8/5/2024"])
    assert [r[0] for r in ok.select(note_to_date("v")).collect()] == [D(2024, 8, 5), None, D(2024, 8, 5)]
    bad = _one_column(spark, ["2024-08-05", "soon"])
    with pytest.raises(PySparkException, match="unreadable date"):
        bad.select(note_to_date("v")).collect()


def test_note_to_date_rejects_unknown_mode():
    with pytest.raises(ValueError):
        note_to_date("v", on_bad_date="skip")


def test_week_start_and_date(spark):
    df = spark.createDataFrame(
        [(_dt.datetime(2024, 8, 18, 23, 59),), (_dt.datetime(2024, 8, 12, 0, 0),), (None,)],
        "ts TIMESTAMP_NTZ",
    )
    got = df.select(week_start("ts"), timestamp_to_date("ts")).collect()
    assert [tuple(r) for r in got] == [
        (D(2024, 8, 12), D(2024, 8, 18)),
        (D(2024, 8, 12), D(2024, 8, 12)),
        (None, None),
    ]


def test_week_spine_bounds(spark):
    weeks = [r[0] for r in week_spine(spark, "2024-08-15", "2024-09-02").collect()]
    assert weeks == [D(2024, 8, 12), D(2024, 8, 19), D(2024, 8, 26), D(2024, 9, 2)]
    assert week_spine(spark, "2024-08-15", "2024-08-11").count() == 0
    assert [r[0] for r in week_spine(spark, "2024-08-15", "2024-08-12").collect()] == [D(2024, 8, 12)]


def test_name_normalization(spark):
    df = spark.createDataFrame(
        [
            ("  José ", "O'Neil-Smith"),
            ("ANNA", "  van  der Berg "),
            ("", "Lee"),
            ("李", "王"),
            ("Ivan", None),
            ("Zoë", "Ünal2"),
        ],
        "first STRING, last STRING",
    )
    rows = df.select(
        lower_trim("last"), letters_only("last"), simplified_name("first", "last")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("o'neil-smith", "eilmith", "josoneilsmith"),
        ("van  der berg", "vandererg", "annavanderberg"),
        ("lee", "ee", "lee"),
        ("王", "", ""),
        (None, None, None),
        ("ünal2", "nal", "zonal"),
    ]


def test_display_key_skips_nulls_keeps_empty(spark):
    df = spark.createDataFrame(
        [("Ann", "Lee", 7), (None, "Lee", 8), ("", "Lee", None), (None, None, None)],
        "first STRING, last STRING, id BIGINT",
    )
    rows = df.select(
        display_key(" ", "first", "last"), display_key(", ", "last", "first"), display_key(" | ", "first", "id")
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("Ann Lee", "Lee, Ann", "Ann | 7"),
        ("Lee", "Lee", "8"),
        (" Lee", "Lee, ", ""),
        ("", "", ""),
    ]


def test_classify_by_cutoff_equal_and_null_are_after(spark):
    df = _one_column(spark, [D(2025, 1, 5), D(2025, 1, 6), D(2025, 1, 7), None], "d DATE")
    got = [r[0] for r in df.select(classify_by_cutoff("d", "2025-01-06")).collect()]
    assert got == ["Before Filing", "After Filing", "After Filing", "After Filing"]


def test_resolve_with_source_and_case_when(spark):
    df = spark.createDataFrame(
        [(D(2020, 1, 1), D(2024, 9, 1)), (None, D(2024, 9, 1)), (None, None)],
        "reported DATE, added DATE",
    )
    best, source = resolve_with_source([("note", "reported"), ("added", "added")])
    label = case_when([(F.col("reported").isNotNull(), "a"), (F.col("added").isNotNull(), "b")], "c")
    rows = df.select(best, source, label).collect()
    assert [tuple(r) for r in rows] == [
        (D(2020, 1, 1), "note", "a"),
        (D(2024, 9, 1), "added", "b"),
        (None, "added", "c"),
    ]
    with pytest.raises(ValueError):
        case_when([])


def test_zero_fill(spark):
    df = _one_column(spark, [3, None], "n BIGINT")
    assert [r[0] for r in df.select(zero_fill("n")).collect()] == [3, 0]


def test_report_period_calendar(spark):
    period = report_period("2024-08-15", "2024-09-04")
    assert period.first_monday == D(2024, 8, 12)
    df = _one_column(spark, [D(2024, 8, 5), D(2024, 8, 12), D(2024, 9, 2), D(2024, 9, 9)], "w DATE")
    assert [r[0] for r in df.select(period.in_calendar("w")).collect()] == [False, True, True, False]
    assert report_period("2024-08-15").end == _dt.date.today()
