"""Worked examples of the five reports on hand-made tables, one rule per case."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from campaignlens.operators.timeline import exit_rows, weekly_exit_totals
from campaignlens.plans import reports
from crm_builder import CATEGORIES as C
from crm_builder import CrmBuilder

D = _dt.date


# ---------------------------------------------------------------- weekly attrition


def test_weekly_attrition_worked_dataset(spark):
    b = CrmBuilder()
    b.campaign(1, "Plant One")
    card, exit_tag = b.tag("Signed", "authorization_card"), b.tag("Quit", "not_in_unit")
    for p in (1, 2, 3, 4, 6):
        b.person(p, "P", str(p))
    b.person(5, exists=False)
    b.log(1, 1, card, "2024-08-01", notes=("2024-08-01",))
    b.log(1, 1, card, "2024-09-01", notes=("2024-09-01",))
    b.log(1, 1, exit_tag, "2024-08-13")
    b.log(2, 1, card, "2024-08-18", notes=("2024-08-18",))
    b.log(2, 1, exit_tag, "2024-08-18 23:59")
    b.log(3, 1, card, "2024-08-28", notes=("2024-08-28",))
    for day in ("2024-08-27", "2024-08-29", "2024-08-30"):
        b.log(3, 1, exit_tag, day)
    b.log(4, 1, card, "2024-08-20")
    b.log(4, 1, exit_tag, "2024-09-06")
    b.log(5, 1, card, "2024-08-01", notes=("2024-08-01",))
    b.log(5, 1, exit_tag, "2024-09-02")
    b.log(6, 1, exit_tag, "2024-08-11")
    b.log(6, 1, exit_tag, "2024-08-20", deleted="2024-08-21")
    b.log(6, 1, exit_tag, "2024-09-09")
    t = b.tables(spark)
    got = reports.weekly_attrition(t, 1, C.authorization_card, C.not_in_unit, "2024-08-15", "2024-09-04")
    assert [tuple(r) for r in got.collect()] == [
        (D(2024, 8, 12), 1, 1),
        (D(2024, 8, 19), 0, 0),
        (D(2024, 8, 26), 1, 1),
        (D(2024, 9, 2), 0, 2),
    ]
    totals = weekly_exit_totals(exit_rows(t, 1, C.not_in_unit)).orderBy("week_start")
    assert [tuple(r) for r in totals.collect()] == [
        (D(2024, 8, 5), 1), (D(2024, 8, 12), 2), (D(2024, 8, 26), 1), (D(2024, 9, 2), 2), (D(2024, 9, 9), 1),
    ]


# ---------------------------------------------------------------- name index


@pytest.mark.parametrize(
    "first, nickname, last, suffix, expected",
    [
        ("Robert", "Bob", "O'Neil", "Jr.", {"boboneil": "Bob O'Neil | x", "boboneiljr": "Bob O'Neil Jr. | x",
                                            "robertoneil": "Robert O'Neil | x",
                                            "robertoneiljr": "Robert O'Neil Jr. | x"}),
        ("Sam", "SAM", "Lee", None, {"samlee": "Sam Lee | x"}),
        ("José", None, "Núñez", "2", {"josnez": "José Núñez | x"}),
        ("Ana", "", "Lee", None, {"analee": "Ana Lee | x", "lee": " Lee | x"}),
        ("李", None, "王", None, {}),
        ("Ana", "Annie", None, None, {}),
    ],
)
def test_name_index_cases(spark, first, nickname, last, suffix, expected):
    b = CrmBuilder()
    b.campaign(1, "Plant One")
    b.person(7, first, last, interact_id="x", nickname=nickname, suffix=suffix)
    b.member(7, 1)
    rows = reports.name_index(b.tables(spark), 1).collect()
    assert {r["simplified_name"]: r["match_key"] for r in rows} == expected
    assert {r["abid_count"] for r in rows} <= {len(expected)}
    assert all(r["first_name"] == first and r["last_name"] == last for r in rows)


# ---------------------------------------------------------------- contact list


def _contact_case(spark, setup):
    b = CrmBuilder()
    b.campaign(1, "Plant One")
    b.campaign(2, "Plant Two")
    b.campaign(3, "Plant Three")
    dnc = b.tag("Do not call", "do_not_contact")
    b.person(7, "Ana", "Lee")
    b.member(7, 1)
    levels = setup(b, dnc)
    levels = levels if isinstance(levels, dict) else {}
    b.member(7, 2, level=levels.get(2, 1))
    t = b.tables(spark)
    return reports.contact_list(t, [1, 2], C.do_not_contact, C.not_in_unit).collect()


def test_contact_list_person_in_two_campaigns_without_contacts(spark):
    rows = _contact_case(spark, lambda b, dnc: None)
    assert [(r["campaign_id"], r["email_1"], r["phone_1"]) for r in rows] == [(1, None, None), (2, None, None)]


def test_contact_list_suppression_in_any_listed_campaign(spark):
    assert _contact_case(spark, lambda b, dnc: b.log(7, 2, dnc)) == []


@pytest.mark.parametrize("variant", ["unlisted campaign", "deleted", "null name"])
def test_contact_list_tags_that_do_not_suppress(spark, variant):
    def setup(b, dnc):
        if variant == "unlisted campaign":
            b.log(7, 3, dnc)
        elif variant == "deleted":
            b.log(7, 2, dnc, deleted="2024-08-21")
        else:
            b.log(7, 2, b.tag(None, "do_not_contact"))

    assert len(_contact_case(spark, setup)) == 2


@pytest.mark.parametrize("level", [4, None])
def test_contact_list_excluded_or_missing_level(spark, level):
    rows = _contact_case(spark, lambda b, dnc: {2: level})
    assert [r["campaign_id"] for r in rows] == [1]


def test_contact_list_email_slots(spark):
    def setup(b, dnc):
        b.email(7, "a@example.org", "good", "2025-01-01")
        b.email(7, "a@example.org", "bad", "2025-01-09")
        b.email(7, "b@example.org", "good", "2025-01-05")
        b.email(7, "c@example.org", None, "2025-01-07")
        b.email(7, "d@example.org", "good", None)
        for n in ("555-0106", "555-0105", "555-0104", "555-0103", "555-0102", "555-0101"):
            b.phone(7, n, "good", "2025-02-01")

    row = _contact_case(spark, setup)[0]
    assert [row[f"email_{i}"] for i in range(1, 5)] == ["d@example.org", "b@example.org", "a@example.org", None]
    assert [row[f"phone_{i}"] for i in range(1, 5)] == ["555-0101", "555-0102", "555-0103", "555-0104"]


# ---------------------------------------------------------------- hire dates


def _hire_case(spark, added, setup):
    b = CrmBuilder()
    b.campaign(1, "Plant One")
    b.campaign(2, "Plant Two")
    hire = b.tag("Hire date", "hire_date")
    b.person(7, "Ana", "Lee")
    b.member(7, 1, added=added)
    setup(b, hire)
    rows = reports.hire_date_report(b.tables(spark), 1, hire, C.not_in_unit, "2025-01-06").collect()
    return sorted(
        ((r["hire_date_best_guess"], r["hired_before_or_after_filing"], r["hire_date_source"]) for r in rows),
        key=str,
    )


NOTE = (D(2025, 1, 5), "Before Filing", "auth_card")
ADDED = (D(2025, 3, 1), "After Filing", "added_to_AB_date")


@pytest.mark.parametrize(
    "setup, expected",
    [
        (lambda b, h: b.log(7, 1, h, notes=("2025-01-05",)), [NOTE]),
        (lambda b, h: b.log(7, 2, h, notes=("2025-01-05",)), [NOTE]),
        (lambda b, h: b.log(7, 1, h, deleted="2024-09-01", notes=("2025-01-05",)), [ADDED]),
        (lambda b, h: (b.log(7, 1, h, notes=("2025-01-05",)), b.log(7, 1, h)), sorted([NOTE, ADDED], key=str)),
    ],
    ids=["note", "other campaign", "deleted", "one tag without note"],
)
def test_hire_date_cases(spark, setup, expected):
    assert _hire_case(spark, "2025-03-01", setup) == expected


def test_hire_date_cutoff_day_and_missing_date_are_after(spark):
    assert _hire_case(spark, "2025-01-06", lambda b, h: None) == [(D(2025, 1, 6), "After Filing", "added_to_AB_date")]
    assert _hire_case(spark, None, lambda b, h: None) == [(None, "After Filing", "added_to_AB_date")]


# ---------------------------------------------------------------- roster


def _roster(spark, setup, on_bad_date="raise"):
    b = CrmBuilder()
    b.campaign(1, "Plant One")
    b.person(7, "Ana", "Lee")
    b.member(7, 1)
    setup(b)
    return reports.campaign_roster(b.tables(spark), 1, C, on_bad_date)


def test_roster_without_tags(spark):
    rows = _roster(spark, lambda b: None).collect()
    assert [(r["unique_key_end"], r["last_first_name"]) for r in rows] == [("Ana Lee | 7", "Lee, Ana")]


def test_roster_every_combination_and_repeats(spark):
    def setup(b):
        for name in ("Paint", "Weld"):
            b.log(7, 1, b.tag(name, "department"))
        for name in ("Day", "Night"):
            b.log(7, 1, b.tag(name, "shift"))

    keys = sorted(r["unique_key_end"] for r in _roster(spark, setup).collect())
    assert len(keys) == 4 and "Ana Lee | Paint | Day | 7" in keys

    def twice(b):
        paint = b.tag("Paint", "department")
        b.log(7, 1, paint)
        b.log(7, 1, paint)

    rows = [tuple(r) for r in _roster(spark, twice).collect()]
    assert len(rows) == 2 and rows[0] == rows[1]


def test_roster_latest_card_and_exit_update_date(spark):
    def setup(b):
        card = b.tag("Signed", "authorization_card")
        b.log(7, 1, card, notes=("9/1/2024",))
        b.log(7, 1, card, notes=("2024-10-01",))
        b.log(7, 1, b.tag("Quit", "not_in_unit"), "2024-09-01", updated="2024-09-05")

    rows = _roster(spark, setup).collect()
    assert [(r["latest_card_date"], r["niu_updated_at"], r["not_in_unit"]) for r in rows] == [
        (D(2024, 10, 1), D(2024, 9, 5), "Quit")
    ]


def test_roster_unreadable_card_note(spark):
    def setup(b):
        b.log(7, 1, b.tag("Signed", "authorization_card"), notes=("soon",))

    with pytest.raises(PySparkException, match="unreadable date"):
        _roster(spark, setup).collect()
    assert [r["latest_card_date"] for r in _roster(spark, setup, "null").collect()] == [None]


def test_roster_note_on_other_tag_never_fails(spark):
    def setup(b):
        b.log(7, 1, b.tag("Day", "shift"), notes=("soon",))

    df = _roster(spark, setup)
    assert df.count() == 1
    assert df.where(F.col("latest_card_date").isNull()).count() == 1
