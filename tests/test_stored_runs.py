"""Stored runs: declared schemas, per-campaign storage, resume and the stream."""

from __future__ import annotations

import datetime as _dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from campaignlens.plans import jobs, reports, runs, storage
from campaignlens.plans.settings import ReportSettings, resolve_settings
from campaignlens.plans.storage import current_run, finished, is_one_process, new_output_dir, shared_dir
from campaignlens.sources.crm import (
    TABLE_NAMES,
    MissingColumnError,
    conform,
    load_tables,
    stream_path,
    table_path,
    table_scan,
)
from campaignlens.streaming.attrition import run_attrition_stream
from crm_builder import CATEGORIES, CrmBuilder
from helpers import assert_same_rows

AS_OF = _dt.date(2026, 7, 6)


@pytest.fixture(scope="module")
def small(spark, sf0001):
    t = load_tables(spark, sf0001)
    return t, resolve_settings(t, on_bad_date="null", as_of=AS_OF)


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_crm_tables_load_counts_and_stores_every_row(spark, tables, request):
    source = request.getfixturevalue(tables)
    out = new_output_dir(spark, "test_load")
    got = {r["table_name"]: r["row_count"] for r in runs.crm_tables_load(spark, source, out).collect()}
    assert set(got) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        assert got[name] == spark.read.parquet(table_path(source, name)).count()
        stored, original = table_scan(spark, out, name), table_scan(spark, source, name)
        assert stored.exceptAll(original).count() == 0
        assert original.exceptAll(stored).count() == 0


def test_reports_read_only_their_campaigns_from_loaded_tables(spark, sf0001):
    out = new_output_dir(spark, "test_load_pruning")
    runs.crm_tables_load(spark, sf0001, out)
    for name in runs.PARTITIONED_BY_CAMPAIGN:
        assert any(p.name.startswith("campaign_id=") for p in _folders(table_path(out, name)))
    source_run = jobs.run_weekly_attrition(spark, sf0001)
    stored_run = jobs.run_weekly_attrition(spark, out)
    assert_same_rows(stored_run.collect(), source_run.collect(), "attrition from loaded tables")
    plan = stored_run._jdf.queryExecution().executedPlan().toString()
    # Logbook scans, known by their columns (the location is shortened in plan text).
    scans = [line for line in plan.split("\n") if "FileScan" in line and "deleted_at#" in line]
    assert scans and all("campaign_id" in line.split("PartitionFilters: [")[1] for line in scans)
    # The stream reads the partitioned logbook too, taking the campaign from the folder names.
    streamed = jobs.run_weekly_attrition_stream(spark, out)
    assert_same_rows(streamed.collect(), source_run.select(streamed.columns).collect(), "stream from loaded tables")


def _folders(path: str):
    import pathlib

    return [p for p in pathlib.Path(path.removeprefix("file:")).iterdir() if p.is_dir()]


def test_crm_tables_load_fails_on_missing_or_unreadable_column(spark, sf0001, tmp_path):
    broken = str(tmp_path / "broken")
    for name in TABLE_NAMES:
        df = spark.read.parquet(table_path(sf0001, name))
        if name == "emails":
            df = df.drop("status")
        if name == "tags":
            df = df.withColumn("tag_category_id", F.lit("not a number"))
        df.write.parquet(table_path(broken, name))
    with pytest.raises(MissingColumnError, match="status"):
        runs.crm_tables_load(spark, broken, new_output_dir(spark, "test_load_missing"))
    spark.read.parquet(table_path(sf0001, "emails")).write.mode("overwrite").parquet(
        table_path(broken, "emails")
    )
    with pytest.raises(PySparkException):
        runs.crm_tables_load(spark, broken, new_output_dir(spark, "test_load_cast"))


def test_weekly_attrition_by_campaign_equals_single_runs_and_resumes(spark, small):
    t, s = small
    out = new_output_dir(spark, "test_attrition_by_campaign")
    stored = runs.weekly_attrition_by_campaign(t, s, out, batch_size=25)
    n_campaigns = t.campaigns.count()
    weeks = reports.weekly_attrition(
        t, s.campaign_id, s.categories.authorization_card, s.categories.not_in_unit,
        s.start_date, s.as_of, s.on_bad_date,
    )
    n_weeks = weeks.count()
    assert stored.count() == n_campaigns * n_weeks
    for campaign in (s.campaign_id, s.campaign_ids[-1]):
        single = reports.weekly_attrition(
            t, campaign, s.categories.authorization_card, s.categories.not_in_unit,
            s.start_date, s.as_of, s.on_bad_date,
        )
        part = stored.where(F.col("campaign_id") == campaign).drop("campaign_id")
        assert_same_rows(part.collect(), single.collect(), f"campaign {campaign}")
    # A resumed run with the same settings finds every campaign done.
    again = runs.weekly_attrition_by_campaign(t, s, out, batch_size=25)
    assert again.count() == stored.count()
    # A rerun that recomputes replaces each campaign's rows instead of appending.
    redo = runs.weekly_attrition_by_campaign(t, s, out, batch_size=25, resume=False)
    assert redo.count() == n_campaigns * n_weeks


def test_campaign_report_run_counts_match_reports_and_skips_done(spark, small):
    t, s = small
    out = new_output_dir(spark, "test_report_run")
    counts = {r["report"]: r["row_count"] for r in runs.campaign_report_run(t, s, out).collect()}
    frames = runs.report_frames(t, s)
    assert counts == {name: frames[name].count() for name in runs.REPORTS}
    again = {r["report"]: r["row_count"] for r in runs.campaign_report_run(t, s, out).collect()}
    assert again == counts


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_campaign_report_run_stores_the_reports_of_the_full_tables(spark, tables, request):
    # The run reads a staged slice of the logbook; each stored report must
    # hold exactly the rows the report gives over the full tables.
    t = load_tables(spark, request.getfixturevalue(tables))
    s = resolve_settings(t, on_bad_date="null", as_of=AS_OF)
    out = new_output_dir(spark, "test_report_run_rows")
    runs.campaign_report_run(t, s, out)
    for name, df in runs.report_frames(t, s).items():
        stored = spark.read.parquet(f"{current_run(spark, out)}/{name}")
        assert_same_rows(stored.collect(), df.select(stored.columns).collect(), name)


def test_campaign_report_run_raise_fails_before_marking_anything(spark, small):
    t, s = small
    strict = s.with_(on_bad_date="raise")
    if runs.bad_notes_in_report_scope(t, strict).limit(1).count() == 0:
        pytest.skip("no unreadable note in scope")
    out = new_output_dir(spark, "test_report_run_raise")
    with pytest.raises(ValueError, match="unreadable"):
        runs.campaign_report_run(t, strict, out)
    with pytest.raises(FileNotFoundError):
        current_run(spark, out)


def test_campaign_report_run_validates_ids(spark, small):
    t, s = small
    with pytest.raises(ValueError, match="unknown campaign"):
        runs.campaign_report_run(t, s.with_(campaign_id=-5), new_output_dir(spark, "test_bad_ids"))


def test_stream_ends_equal_to_batch_and_survives_restart(spark, small, tmp_path):
    t, s = small
    c = s.categories
    # The logbook arrives as several files in a shuffled order.
    landing = str(tmp_path / "landing")
    t.logbook.repartition(6, F.rand(7)).write.parquet(landing)
    out = new_output_dir(spark, "test_stream")
    args = (t, landing, out, s.campaign_id, c.authorization_card, c.not_in_unit, s.start_date, AS_OF, "null")
    streamed = run_attrition_stream(*args, max_files_per_trigger=2).collect()
    batch = reports.weekly_attrition(
        t, s.campaign_id, c.authorization_card, c.not_in_unit, s.start_date, AS_OF, "null"
    ).collect()
    assert_same_rows(streamed, batch, "stream")
    restarted = run_attrition_stream(*args, max_files_per_trigger=2).collect()
    assert_same_rows(restarted, batch, "restarted stream")


def test_stream_merges_facts_of_many_small_batches(spark, small, tmp_path, monkeypatch):
    from campaignlens.streaming import attrition

    t, s = small
    c = s.categories
    monkeypatch.setattr(attrition, "MERGE_EVERY", 3)
    landing = str(tmp_path / "landing")
    t.logbook.repartition(8, F.rand(3)).write.parquet(landing)
    out = new_output_dir(spark, "test_stream_merge")
    args = (t, landing, out, s.campaign_id, c.authorization_card, c.not_in_unit, s.start_date, AS_OF, "null")
    streamed = run_attrition_stream(*args, max_files_per_trigger=1).collect()
    batch = reports.weekly_attrition(t, s.campaign_id, c.authorization_card, c.not_in_unit, s.start_date, AS_OF, "null")
    assert_same_rows(streamed, batch.collect(), "merged stream")
    assert finished(spark, out, attrition.MERGED_FACTS, f"{attrition.MERGED_FACTS}/_ready") == {"2", "5"}


def test_job_entry_points_store_under_shared_folder(spark, sf0001):
    rows = jobs.run_name_index_by_campaign(spark, sf0001)
    assert set(rows.columns) >= {"campaign_id", "simplified_name", "abid_count"}
    assert rows.count() > 0


def test_stream_fails_on_unreadable_card_note_when_asked(spark, small, tmp_path):
    t, s = small
    c = s.categories
    bad = runs.bad_notes(t, s.campaign_id, c.authorization_card, None).join(
        t.entities.select(F.col("id").alias("taggable_id")), "taggable_id", "left_semi"
    )
    if bad.limit(1).count() == 0:
        pytest.skip("no unreadable card note in the campaign")
    out = new_output_dir(spark, "test_stream_raise")
    with pytest.raises(Exception, match="unreadable date"):
        run_attrition_stream(
            t, stream_path(t.source, "taggable_logbook"), out, s.campaign_id, c.authorization_card, c.not_in_unit,
            s.start_date, AS_OF, "raise",
        )


# ---------------------------------------------------------------- running again into the same folder


def built():
    """Two campaigns with one exit and one contactable member each; all made up for the tests."""
    b = CrmBuilder()
    for campaign in (1, 2):
        b.campaign(campaign, f"Plant {campaign}")
        person = b.person(campaign, "Ann", f"Lee{campaign}", interact_id=f"i{campaign}")
        b.member(person, campaign)
        b.email(person, f"ann{campaign}@example.org")
    tags = {role: b.tag(role, role) for role in ("authorization_card", "not_in_unit", "do_not_contact", "hire_date")}
    return b, tags


def settings_of(tags: dict, **more) -> ReportSettings:
    return ReportSettings(**{
        "categories": CATEGORIES, "campaign_id": 1, "campaign_ids": (1, 2), "hire_date_tag_id": tags["hire_date"],
        "cutoff_date": "2024-09-01", "start_date": "2024-08-15", "as_of": "2024-09-04", **more,
    })


def test_contact_list_rerun_drops_people_tagged_since(spark):
    b, tags = built()
    s, out = settings_of(tags), new_output_dir(spark, "test_rerun_contacts")
    first = runs.contact_list_all_campaigns(b.tables(spark), s, out)
    assert [(r.campaign_id, r.entity_id, r.email_1) for r in first.collect()] == [
        (1, 1, "ann1@example.org"), (2, 2, "ann2@example.org"),
    ]
    b.log(1, 2, tags["do_not_contact"])
    again = runs.contact_list_all_campaigns(b.tables(spark), s, out)
    assert [r.entity_id for r in again.collect()] == [2]


@pytest.mark.parametrize("resume", [True, False])
def test_attrition_rerun_forgets_deleted_rows(spark, resume):
    b, tags = built()
    s, out = settings_of(tags), new_output_dir(spark, "test_rerun_attrition")
    b.log(1, 1, tags["not_in_unit"], "2024-08-20")
    left = F.sum("removed_without_card")
    assert runs.weekly_attrition_by_campaign(b.tables(spark), s, out).agg(left).first()[0] == 1
    b.rows["taggable_logbook"].clear()
    assert runs.weekly_attrition_by_campaign(b.tables(spark), s, out, resume=resume).agg(left).first()[0] == 0


def test_report_run_recovers_after_a_bad_note_is_fixed(spark):
    b, tags = built()
    s, out = settings_of(tags, on_bad_date="raise"), new_output_dir(spark, "test_rerun_notes")
    b.log(1, 1, tags["authorization_card"], notes=("soon",))
    with pytest.raises(ValueError, match="unreadable"):
        runs.campaign_report_run(b.tables(spark), s, out)
    b.rows["taggable_logbook"].clear()
    counts = {r.report: r.row_count for r in runs.campaign_report_run(b.tables(spark), s, out).collect()}
    assert counts == {"hire_date_report": 1, "campaign_roster": 1, "contact_list": 2, "name_index": 1, "weekly_attrition": 4}


def test_report_run_refuses_an_unknown_hire_date_tag(spark):
    b, tags = built()
    with pytest.raises(ValueError, match="hire-date tag id: -99"):
        runs.campaign_report_run(b.tables(spark), settings_of(tags, hire_date_tag_id=-99), new_output_dir(spark, "test_tag"))


def test_stopped_job_goes_on_in_the_same_folder(spark, sf0001, monkeypatch):
    out, real, calls = new_output_dir(spark, "test_stopped"), storage.write_partitioned, []

    def fails_late(df, path, *args, **kwargs):
        if "_stage" not in path:
            calls.append(path)
            if len(calls) == 2:
                raise RuntimeError("stopped")
        real(df, path, *args, **kwargs)

    monkeypatch.setattr(storage, "write_partitioned", fails_late)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.run_weekly_attrition_by_campaign(spark, sf0001, out)
    rows = jobs.run_weekly_attrition_by_campaign(spark, sf0001, out)
    # 60 campaigns in batches of 20: one before the stop, the failed one, and two after it.
    assert len(calls) == 4 and len(set(calls)) == 1
    assert_same_rows(rows.collect(), jobs.run_weekly_attrition_by_campaign(spark, sf0001).collect(), "resumed run")


def test_campaigns_read_back_in_order_from_several_files(spark, tmp_path):
    rows = spark.createDataFrame([(c, f"n{(7 * i) % 50:02d}") for c in (2, 1) for i in range(50)], "campaign_id long, last_name string")
    storage.write_partitioned(rows.repartition(5), str(tmp_path / "out"))
    got = storage.read_partitioned(spark, str(tmp_path / "out"), rows.schema, ["last_name"]).collect()
    assert [tuple(r) for r in got] == [(c, f"n{i:02d}") for c in (1, 2) for i in range(50)]


def test_unreadable_value_fails_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException, match="unreadable value in column id: x7"):
            conform(spark.createDataFrame([("x7", "Shift")], "id string, name string"), "tag_categories").collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_only_a_local_session_may_lack_a_shared_folder():
    class Unset:
        conf = {}

        class sparkContext:
            master = "spark://somewhere:7077"
            getCheckpointDir = staticmethod(lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Unset)
    assert is_one_process("local[8]") and not is_one_process("local-cluster[2,1,1024]")
