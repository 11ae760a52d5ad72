"""Duplicate people, outside names, support and contact changes, with expected rows written by hand.

Every name, address and date here is made up for the tests.
"""

from __future__ import annotations

import datetime as _dt

import pytest

from campaignlens.plans.matching import duplicate_people, outside_name_matches
from campaignlens.plans.storage import stored_steps
from campaignlens.plans.support import SLOTS, campaign_support_summary, contact_list_changes, support_by_work_group
from crm_builder import CATEGORIES, CrmBuilder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_duplicates_carry_over_through_ids_and_emails(spark, tmp_path):
    b = CrmBuilder()
    people = [(9, "Ann", "Lee", "a"), (5, "ann", "Lee!", "b"), (7, "Cy", "Fox", "b"), (3, "Cy", "Fox", None), (2, "Di", "Ray", " "), (1, "Ed", "Ray", " "), (4, None, "Lee", None)]
    for i, first, last, key in people:
        b.person(i, first, last, interact_id=key)
    for owner, address in [(9, " X@y.z"), (5, "x@Y.z "), (5, "x@y.z"), (7, "c@y"), (3, "c@y"), (4, "x@y.z"), (1, "@"), (2, "@")]:
        b.email(owner, address, status="bad")
    got = duplicate_people(b.tables(spark), stored_steps(str(tmp_path)))
    assert rows(got) == [(3, 3, 4), (5, 3, 4), (7, 3, 4), (9, 3, 4)]
    assert rows(duplicate_people(CrmBuilder().tables(spark), stored_steps(str(tmp_path / "none")))) == []


def test_outside_names_find_members_of_their_own_campaign(spark):
    b = CrmBuilder()
    b.campaign(1, "Mill")
    b.campaign(2, "Dock")
    b.person(1, "Robert", "Smith", interact_id="r", nickname="Bob", suffix="jr")
    b.person(2, "Al", "Poe", interact_id="p")
    b.person(3, "AL", "Poe", interact_id="q")
    for i in (1, 2, 3):
        b.member(i, 1)
    names = [(1, 1, "BOB", "Smith Jr."), (2, 2, "Bob", "Smith"), (3, 1, "al", "poe"), (4, 1, None, "Poe"), (5, 1, "-", "-")]
    got = outside_name_matches(b.tables(spark), spark.createDataFrame(names, "id long, campaign_id long, first_name string, last_name string"))
    assert [r[4:] for r in rows(got)] == [
        ("bobsmithjr", 1, "r", "Bob Smith jr | r"), ("bobsmith", 0, None, None), ("alpoe", 2, None, None), (None, 0, None, None), ("", 0, None, None),
    ]


@pytest.fixture(scope="module")
def campaign(spark):
    """Three members, one added late; one signed twice, one signed late and left."""
    b = CrmBuilder()
    b.campaign(1, "Mill")
    b.campaign(2, "Dock")
    for i, added in enumerate(["2024-06-01", None, "2024-12-01"], 1):
        b.person(i, f"P{i}", "Doe")
        b.member(i, 1, added)
        b.member(i, 1, added)
    card, gone, day, night = (b.tag(*x) for x in [("card", "authorization_card"), ("quit", "not_in_unit"), ("Day", "shift"), (None, "shift")])
    b.log(1, 1, card, notes=("2024-08-20", "8/30/2024"))
    b.log(2, 1, card, notes=("2024-12-20", "soon"))
    b.log(2, 1, gone)
    b.log(8, 1, gone)
    b.log(3, 1, gone, created="2024-12-02")
    for person, tag in [(1, day), (1, night), (2, day), (2, day)]:
        b.log(person, 1, tag)
    b.email(1, "new@y")
    return b.tables(spark), day, night


def test_support_summary_counts_people_as_of_a_date(campaign):
    t, *_ = campaign
    got = campaign_support_summary(t, CATEGORIES, _dt.date(2024, 9, 1), "null")
    assert rows(got) == [(1, "Mill", 2, 1, 0.5, 2), (2, "Dock", 0, 0, None, 0)]


def test_support_by_shift_keeps_members_without_one(campaign):
    t, day, night = campaign
    got = support_by_work_group(t, CATEGORIES, "null")
    assert rows(got.where(got.tag_category_id == CATEGORIES.shift).drop("tag_category_id")) == sorted(
        [(1, day, "Day", 2, 2, 1.0), (1, night, None, 1, 1, 1.0), (1, None, None, 1, 0, 0.0)], key=repr
    )
    assert rows(got.where(got.tag_category_id == CATEGORIES.department).select("members", "signed_members")) == [(3, 2)]


def test_contact_changes_since_an_earlier_list(spark, campaign):
    t, *_ = campaign
    schema = "campaign_id long, entity_id long, " + ", ".join(f"{s} string" for s in SLOTS)

    def changes(*earlier):
        before = spark.createDataFrame([(1, i, email, *[None] * 7) for i, email in earlier], schema)
        return [r[1:6] for r in rows(contact_list_changes(t, before, None, CATEGORIES))]

    # The other two members have left and are not on the current list.
    assert changes() == [(1, "added", "P1", "Doe", "new@y")]
    assert changes((1, "new@y"), (1, "new@y")) == []
    assert changes((1, "new@y"), (1, None), (2, "x@y")) == [(1, "changed", "P1", "Doe", "new@y"), (2, "removed", None, None, None)]
