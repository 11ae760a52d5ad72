"""Report order, invariants that hold on any data, and the shape of the plans."""

from __future__ import annotations

import contextlib
import datetime as _dt
import io
import re

import pytest

from campaignlens.plans import jobs
from helpers import as_bag, is_sorted_nulls_last

SORTED_REPORTS = {
    "campaign_roster": ["last_name", "first_name"],
    "contact_list": ["campaign_name", "last_name", "first_name"],
    "name_index": ["last_name", "interact_id", "simplified_name", "match_key"],
}


@pytest.mark.parametrize("name", sorted(SORTED_REPORTS))
def test_reports_come_in_report_order(spark, sf001, name):
    df = getattr(jobs, f"run_{name}")(spark, sf001)
    rows = df.collect()
    assert rows
    assert is_sorted_nulls_last(rows, [df.columns.index(c) for c in SORTED_REPORTS[name]])


def test_contact_slots_never_repeat_a_value(spark, sf001):
    for row in jobs.run_contact_list(spark, sf001).collect():
        for prefix in ("email", "phone"):
            values = [row[f"{prefix}_{i}"] for i in range(1, 5) if row[f"{prefix}_{i}"] is not None]
            assert len(values) == len(set(values))


def test_name_index_is_unique_on_its_key(spark, sf001):
    rows = jobs.run_name_index(spark, sf001).collect()
    keys = [(r["interact_id"], r["simplified_name"]) for r in rows]
    assert len(keys) == len(set(keys))
    per_id: dict = {}
    for iid, _ in keys:
        per_id[iid] = per_id.get(iid, 0) + 1
    assert all(r["abid_count"] == per_id[r["interact_id"]] for r in rows)


def test_attrition_weeks_are_consecutive_mondays(spark, sf001):
    weeks = [r["week_start"] for r in jobs.run_weekly_attrition(spark, sf001).collect()]
    assert weeks and all(w.weekday() == 0 for w in weeks)
    assert all(b - a == _dt.timedelta(days=7) for a, b in zip(weeks, weeks[1:]))


@pytest.mark.parametrize("name", ["weekly_attrition", "campaign_roster", "contact_list", "name_index"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(as_bag(getattr(jobs, f"run_{name}")(spark, sf001).collect()))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = ["hire_date_report", "campaign_roster", "contact_list", "name_index", "weekly_attrition",
           "card_signings_by_week", "shared_name_keys"]


@pytest.mark.parametrize("name", REPORTS)
def test_plans_stay_in_the_jvm_and_have_no_cartesian_product(spark, sf001, name):
    plan = _plan(getattr(jobs, f"run_{name}")(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_roster_reads_the_logbook_once_for_all_dimensions(spark, sf001):
    plan = _plan(jobs.run_attach_tag_dimensions(spark, sf001))
    assert plan.count("taggable_logbook.parquet") == 1


def test_contact_slots_limit_each_owner_before_the_shuffle(spark, sf001):
    for name in ("email_slots", "phone_slots"):
        assert "WindowGroupLimit" in _plan(getattr(jobs, f"run_{name}")(spark, sf001))


def test_logbook_filters_reach_the_scan(spark, sf001):
    df = jobs.run_weekly_attrition(spark, sf001)
    scans = [line for line in _plan(df).split("\n") if "taggable_logbook.parquet" in line]
    assert scans and all("PushedFilters: [" in s and "IsNull(deleted_at)" in s for s in scans)


def _shuffle_inputs(df) -> list[str]:
    """The input column lists of the plan's shuffles, from the formatted plan."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    blocks = [b for b in buf.getvalue().split("\n\n") if re.match(r"\(\d+\) Exchange", b)]
    return [m.group(1) for b in blocks for m in [re.search(r"Input \[\d+\]: \[(.*)\]", b)] if m]


@pytest.mark.parametrize("name", ["weekly_attrition", "hire_date_report", "campaign_roster"])
def test_note_text_never_crosses_a_shuffle_when_bad_notes_read_as_null(spark, sf001, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        inputs = _shuffle_inputs(getattr(jobs, f"run_{name}")(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any("note_date#" in i for i in inputs)
    assert not any(re.search(r"\btext#", i) for i in inputs)


def test_people_without_an_id_are_not_joined_on_the_id(spark, sf001):
    # A NULL-safe join on the id is planned with coalesce(interact_id, ...) as
    # a join key, which sends every id-less row to one partition.
    joins = [line for line in _plan(jobs.run_name_index(spark, sf001)).split("\n") if "Join" in line]
    assert joins and not any("coalesce(interact_id" in line for line in joins)
