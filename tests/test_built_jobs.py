"""Registered jobs on a small built set of tables, with expected rows written by hand.

Every name, address and date here is made up for the tests.
"""

from __future__ import annotations

import datetime as _dt

import pytest

from campaignlens.plans import jobs
from campaignlens.plans.reports import campaign_roster, shared_name_keys
from campaignlens.plans.settings import resolve_settings
from campaignlens.sources.crm import load_tables, table_path
from crm_builder import CrmBuilder

D = _dt.date


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Campaign 1 with three members (one named without a last name), campaign 2 with one, and an unknown person's rows."""
    b = CrmBuilder()
    b.campaign(1, "Mill")
    b.campaign(2, "Dock")
    for i, (first, last, key) in enumerate([("Ann", "Lee", "a"), ("Bo", "Ray", "b"), ("Cy", None, "c"), ("ANN", "Lee!", "d")], 1):
        b.person(i, first, last, interact_id=key)
        b.member(i, 2 if i == 4 else 1)
    tags = {role: b.tag(role, role) for role in ("authorization_card", "not_in_unit", "do_not_contact", "hire_date", "shift")}
    b.log(1, 1, tags["authorization_card"], notes=("2024-08-20", "8/30/2024"))
    b.log(2, 1, tags["authorization_card"], notes=("soon",))
    b.log(2, 1, tags["hire_date"], notes=("1/2/2020",))
    b.log(3, 1, tags["hire_date"], deleted="2024-09-01", notes=("never",))
    b.log(3, 1, tags["not_in_unit"])
    b.log(3, 1, tags["not_in_unit"], deleted="2024-09-01")
    b.log(4, 2, tags["do_not_contact"])
    b.log(4, 2, b.tag("a later name", "do_not_contact"))
    b.log(4, 1, b.tag("never call", "do_not_contact"))
    b.log(4, 1, b.tag(None, "not_in_unit"))
    b.email(1, "a@x", created="2024-01-01")
    b.email(1, "a@x", created="2024-02-01")
    b.email(1, "b@x")
    b.email(2, "c@x", status="bad")
    b.phone(2, "555-0100")
    b.phone(4, "555-0101")
    b.log(1, 1, tags["shift"], notes=("no date",))
    out = str(tmp_path_factory.mktemp("built") / "tables")
    built = b.tables(spark)
    for name in b.rows:
        built.table(name).coalesce(1).write.parquet(table_path(out, name))
    return out


def values(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


def test_rows_are_read_filtered_and_projected(spark, folder):
    assert jobs.run_table_scan(spark, folder).count() == 11
    assert values(jobs.run_filter_in_list(spark, folder), "entity_id", "campaign_id") == [(1, 1), (2, 1), (3, 1), (4, 2)]
    assert values(jobs.run_filter_equals(spark, folder), "taggable_id") == [(2,), (3,)]
    assert values(jobs.run_require_not_null(spark, folder), "id") == [(1,), (2,), (4,)]
    people = jobs.run_project_columns(spark, folder)
    assert people.columns == ["entity_id", "interact_id", "first_name", "last_name", "interact_id_for_lookups", "source"]
    assert values(people, *people.columns) == [
        (1, "a", "Ann", "Lee", "a", "entities"), (2, "b", "Bo", "Ray", "b", "entities"),
        (3, "c", "Cy", None, "c", "entities"), (4, "d", "ANN", "Lee!", "d", "entities"),
    ]
    added = jobs.run_attach_parameters(spark, folder)
    assert values(added, *added.columns) == [(i, D(2024, 6, 1), D(2025, 1, 6)) for i in (1, 2, 3)]


def test_one_member_list_serves_both_kinds_of_contacts(spark, folder):
    counts = jobs.run_reuse_subquery(spark, folder)
    # The first member has two different addresses, the second only a bad one and a phone.
    assert [tuple(x or 0 for x in r) for r in values(counts, *counts.columns)] == [(1, 2, 0), (2, 0, 1), (3, 0, 0)]


def test_tags_of_people_and_campaigns(spark, folder):
    left = jobs.run_tagged_people(spark, folder)
    assert values(left, "id", "interact_id", "first_name", "last_name", "tag_name", "tag_date") == [
        (3, "c", "Cy", None, "not_in_unit", D(2024, 8, 20)), (4, "d", "ANN", "Lee!", None, D(2024, 8, 20)),
    ]
    # The greatest name of both campaigns counts; a tag without a name gives none.
    flags = jobs.run_pivot_tag_flags(spark, folder)
    assert values(flags, *flags.columns) == [(3, None, "not_in_unit"), (4, "never call", None)]
    counts = jobs.run_zero_fill(spark, folder)
    assert values(counts, *counts.columns) == [(1, 2), (2, 0)]


def test_only_unreadable_dates_on_live_date_tags_are_quarantined(spark, folder):
    assert values(jobs.run_card_note_quarantine(spark, folder), "taggable_id", "text") == [(2, "soon")]
    plan = jobs.runs.bad_notes(load_tables(spark, folder), None, 8, None)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("taggable_id#") and plan.count("deleted_at#") and plan.count("Union") == 0


def test_card_signings_count_each_member_once(spark, folder):
    rows = [r for r in jobs.run_card_signings_by_week(spark, folder).collect() if r.week_start in (D(2024, 8, 12), D(2024, 8, 19), D(2024, 8, 26))]
    assert [tuple(r)[1:4] for r in rows] == [(0, 0, 3), (1, 1, 3), (0, 1, 3)]
    stored = jobs.run_card_signings_by_week_by_campaign(spark, folder).where("week_start = '2024-08-19'").collect()
    assert [tuple(r)[2:5] for r in stored] == [(1, 1, 3), (0, 0, 1)]


def test_every_campaign_gets_its_own_report(spark, folder):
    hires = jobs.run_hire_date_report_by_campaign(spark, folder)
    assert [r[0] for r in values(hires, "campaign_id")] == [1, 1, 1, 2]
    contacts = jobs.run_contact_list_all_campaigns(spark, folder)
    # The third person has left and the fourth must not be contacted.
    assert [(r.campaign_id, r.entity_id) for r in contacts.collect()] == [(1, 1), (1, 2)]
    assert {(r.campaign_id, r.interact_id) for r in jobs.run_name_index_by_campaign(spark, folder).collect()} >= {(1, "a"), (2, "d")}


def test_rosters_of_all_campaigns_are_the_single_rosters(spark, folder):
    stored = jobs.run_campaign_roster_by_campaign(spark, folder)
    t = load_tables(spark, folder)
    categories = resolve_settings(t).categories
    for campaign, members in ((1, 3), (2, 1)):
        one = campaign_roster(t, campaign, categories, "null")
        own = stored.where(stored.campaign_id == campaign)
        assert values(own, *one.columns) == values(one, *one.columns) and own.count() == members


def test_shared_name_keys_list_people_not_pairs(spark, folder):
    got = shared_name_keys(load_tables(spark, folder), 1, 2)
    assert values(got.where("simplified_name = 'annlee'"), "campaign_id", "interact_id") == [(1, "a"), (2, "d")]


def test_shared_name_keys_grow_with_the_people_of_a_common_name(spark):
    b = CrmBuilder()
    for campaign in (1, 2):
        b.campaign(campaign, f"Plant {campaign}")
        for i in range(200):
            b.member(b.person(1000 * campaign + i, "Jo", "Doe", interact_id=f"{campaign}-{i}"), campaign)
    keys = shared_name_keys(b.tables(spark), 1, 2)
    assert keys.where("simplified_name = 'jodoe'").count() == 400
