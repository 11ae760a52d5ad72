"""Stored runs: load the CRM tables, run reports for all campaigns, quarantine notes.

Every run writes below a folder given by the caller (a shared folder on a
cluster) and returns a DataFrame over what it stored, so the returned rows
are exactly the stored rows. Run again into the same folder, a job replaces
its result; a job that was stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.dates import parse_note_date
from campaignlens.operators.members import member_rows
from campaignlens.operators.scope import Scope, in_scope
from campaignlens.operators.tags import live_rows
from campaignlens.plans import reports
from campaignlens.plans.settings import ReportSettings
from campaignlens.plans.storage import (
    DONE_DIR,
    StoredRun,
    current_run,
    finished,
    mark_finished,
    new_output_dir,
    open_run,
    read_partitioned,
    run_per_campaign,
    stage,
    stored_steps,
    write_partitioned,
)
from campaignlens.sources.crm import TABLE_NAMES, CrmTables, table_path, table_scan

# ------------------------------------------------------------------ loading


# Tables stored partitioned by campaign: reports scoped to campaigns then read
# only those campaigns' folders instead of the whole table.
PARTITIONED_BY_CAMPAIGN = ("taggable_logbook", "campaigns_entities")


def crm_tables_load(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Read the nine CRM tables in their declared schemas and store each one.

    Missing columns fail before anything is written; values that cannot be
    cast fail the write. Rows are kept as they are. Each table is stored as
    ``out/<table>.parquet``, so ``load_tables(spark, out)`` reads the stored
    set. The logbook and the memberships are stored partitioned by campaign,
    so a report scoped to some campaigns reads only their folders (partition
    pruning); rows are rebalanced by campaign before the write, which splits
    a large campaign over several tasks and files. A load replaces whatever
    was stored there before. Returns one row per table with the number of
    rows stored.
    """
    frames = {name: table_scan(spark, source, name) for name in TABLE_NAMES}
    counts = []
    for name, df in frames.items():
        path = table_path(out, name)
        writer = df.write.mode("overwrite")
        if name in PARTITIONED_BY_CAMPAIGN:
            writer = (
                df.hint("rebalance", "campaign_id")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("campaign_id")
            )
        writer.parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


# ------------------------------------------------------------------ note quality


def bad_notes(
    t: CrmTables, scope: Scope, card_category_id: int, hire_date_tag_id: int | None
) -> DataFrame:
    """Notes on live card-category or hire-date logbook rows whose text is not a date.

    NULL text is not listed; nor are notes on other tags or orphan notes.
    """
    dated = F.col("tag_category_id") == F.lit(card_category_id)
    if hire_date_tag_id is not None:
        dated = dated | (F.col("id") == F.lit(hire_date_tag_id))
    tags = t.tags.where(dated).select(F.col("id").alias("tag_id"))
    scoped = live_rows(t.logbook).where(in_scope("campaign_id", scope)).join(tags, "tag_id", "left_semi")
    scoped = scoped.select(F.col("id").alias("logbook_id"), "taggable_id", "campaign_id", "tag_id")
    notes = t.notes.where(F.col("text").isNotNull()).select(
        F.col("id").alias("note_id"), F.col("owner_id").alias("logbook_id"), "text"
    )
    joined = scoped.join(notes, "logbook_id")
    return joined.where(parse_note_date("text").isNull()).select(
        "note_id", "logbook_id", "taggable_id", "campaign_id", "tag_id", "text"
    )


def store_quarantine(
    t: CrmTables, scope: Scope, card_category_id: int, hire_date_tag_id: int | None, out: str
) -> DataFrame:
    """Write the unreadable notes to a quarantine table and return it."""
    bad_notes(t, scope, card_category_id, hire_date_tag_id).write.mode("overwrite").parquet(out)
    return t.spark.read.parquet(out)


def bad_notes_in_report_scope(t: CrmTables, s: ReportSettings) -> DataFrame:
    """Unreadable notes that would fail one of the five reports for ``s``.

    Card notes count on live card rows of the campaign whose person exists;
    hire-date notes on members' live hire-date rows in any campaign.
    """
    card = bad_notes(t, s.campaign_id, s.categories.authorization_card, None)
    card = card.join(t.entities.select(F.col("id").alias("taggable_id")), "taggable_id", "left_semi")
    if s.hire_date_tag_id is None:
        return card
    hire = bad_notes(t, None, -1, s.hire_date_tag_id)
    members = member_rows(t, s.campaign_id).select(F.col("entity_id").alias("taggable_id"))
    hire = hire.join(members, "taggable_id", "left_semi")
    return card.unionByName(hire)


# ------------------------------------------------------------------ one campaign, five reports

REPORTS = ("hire_date_report", "campaign_roster", "contact_list", "name_index", "weekly_attrition")


def validate_settings(t: CrmTables, s: ReportSettings) -> None:
    """Check parameters and ids before any report runs."""
    if s.on_bad_date not in ("raise", "null"):
        raise ValueError(f"on_bad_date must be 'raise' or 'null', got {s.on_bad_date!r}")
    if s.slots < 1:
        raise ValueError("slots must be at least 1")
    if not s.campaign_ids:
        raise ValueError("campaign_ids must not be empty")
    if s.start_date > s.as_of:
        raise ValueError("start_date is after as_of")
    wanted_categories = set(s.categories.roster_dimensions().values()) | {
        s.categories.authorization_card, s.categories.do_not_contact,
    }
    found = {
        int(r["id"])
        for r in t.tag_categories.where(F.col("id").isin(sorted(wanted_categories))).select("id").collect()
    }
    missing = sorted(wanted_categories - found)
    if missing:
        raise ValueError(f"unknown tag category ids: {missing}")
    wanted_campaigns = set(s.campaign_ids) | {s.campaign_id}
    found_campaigns = {
        int(r["id"])
        for r in t.campaigns.where(F.col("id").isin(sorted(wanted_campaigns))).select("id").collect()
    }
    unknown = sorted(wanted_campaigns - found_campaigns)
    if unknown:
        raise ValueError(f"unknown campaign ids: {unknown}")
    if s.hire_date_tag_id is None:
        raise ValueError("no hire-date tag")
    if t.tags.where(F.col("id") == F.lit(s.hire_date_tag_id)).isEmpty():
        raise ValueError(f"unknown hire-date tag id: {s.hire_date_tag_id}")


def report_frames(t: CrmTables, s: ReportSettings) -> dict[str, DataFrame]:
    c = s.categories
    return {
        "hire_date_report": reports.hire_date_report(
            t, s.campaign_id, s.hire_date_tag_id, c.not_in_unit, s.cutoff_date, s.on_bad_date
        ),
        "campaign_roster": reports.campaign_roster(t, s.campaign_id, c, s.on_bad_date),
        "contact_list": reports.contact_list(
            t, list(s.campaign_ids), c.do_not_contact, c.not_in_unit, s.slots, s.excluded_level, s.bad_status
        ),
        "name_index": reports.name_index(t, s.campaign_id),
        "weekly_attrition": reports.weekly_attrition(
            t, s.campaign_id, c.authorization_card, c.not_in_unit, s.start_date, s.as_of, s.on_bad_date
        ),
    }


def settings_record(s: ReportSettings) -> dict:
    return {
        "categories": s.categories.__dict__, "campaign_id": s.campaign_id,
        "campaign_ids": list(s.campaign_ids), "hire_date_tag_id": s.hire_date_tag_id,
        "cutoff_date": s.cutoff_date, "start_date": s.start_date, "as_of": s.as_of,
        "slots": s.slots, "excluded_level": s.excluded_level, "bad_status": s.bad_status,
        "on_bad_date": s.on_bad_date,
    }


SCOPE_DIR = "_scope"


def report_scope_tables(t: CrmTables, s: ReportSettings, run: StoredRun) -> CrmTables:
    """The tables the five reports read, with the logbook cut to the rows they can touch.

    The reports read logbook rows of their campaigns (the report campaign and
    the contact list's campaigns) and hire-date rows of any campaign. Those
    rows, soft-deleted ones included, are written once under the run's
    ``_scope`` partitioned by campaign and read back, so the largest table is scanned
    once for the run instead of once or twice per report, and a report on one
    campaign reads only that campaign's part of the slice (plus the hire-date
    rows). Every other table is read as it is.
    """
    spark = t.spark
    campaigns = sorted(set(s.campaign_ids) | {s.campaign_id})
    keep = F.col("campaign_id").isin(campaigns)
    if s.hire_date_tag_id is not None:
        keep = keep | (F.col("tag_id") == F.lit(s.hire_date_tag_id))
    path = f"{run.path}/{SCOPE_DIR}/taggable_logbook"
    ready_dir = f"{SCOPE_DIR}/_ready"
    if "taggable_logbook" not in finished(spark, run.path, run.fingerprint, ready_dir):
        run.staged.append(path)
        (
            t.logbook.where(keep)
            .hint("rebalance", "campaign_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("campaign_id")
            .parquet(path)
        )
        mark_finished(spark, run.path, ["taggable_logbook"], run.fingerprint, ready_dir)
    frames = {name: t.table(name) for name in TABLE_NAMES if name != "taggable_logbook"}
    frames["taggable_logbook"] = spark.read.schema(t.logbook.schema).parquet(path)
    return CrmTables.from_frames(spark, frames)


def campaign_report_run(t: CrmTables, s: ReportSettings, out: str, resume: bool = True) -> DataFrame:
    """Run the five reports for one setting and store each as its own table.

    Parameters are validated first. The logbook rows the reports can touch
    are then staged once (``report_scope_tables``) and every report reads
    that slice. With ``on_bad_date='raise'`` the notes in every report's
    scope are checked before any report is written, so a bad note fails the
    run with no report marked done. A report is marked
    done only after its table is written; a stopped run is taken up with the
    reports it lacks, but one that failed on bad notes starts anew. Returns rows
    per stored report; ``current_run(spark, out)`` names the folder they are in.
    """
    spark = t.spark
    validate_settings(t, s)
    run = open_run(spark, out, settings_record(s), resume)
    scoped = report_scope_tables(t, s, run)
    if s.on_bad_date == "raise":
        bad = bad_notes_in_report_scope(scoped, s).select("note_id", "text").limit(5).collect()
        if bad:
            run.abandon()
            sample = ", ".join(f"{r['note_id']}: {r['text']!r}" for r in bad)
            raise ValueError(f"unreadable date notes in report scope (first ones: {sample})")
    done = finished(spark, run.path, run.fingerprint, DONE_DIR)
    for name, df in report_frames(scoped, s).items():
        if name in done:
            continue
        df.write.mode("overwrite").parquet(f"{run.path}/{name}")
        mark_finished(spark, run.path, [name], run.fingerprint, DONE_DIR)
    run.finish()
    counts = [(name, spark.read.parquet(f"{run.path}/{name}").count()) for name in REPORTS]
    return spark.createDataFrame(counts, "report STRING, row_count BIGINT")


# ------------------------------------------------------------------ every campaign


def all_campaign_ids(t: CrmTables) -> list[int]:
    """Ids of all campaigns (a small dimension table; a few dozen rows).

    The all-campaign runs scope every step by this list, so rows naming a
    campaign missing from ``campaigns`` take no part.
    """
    return sorted(int(r["id"]) for r in t.campaigns.select("id").distinct().collect())


def store_by_campaign(spark: SparkSession, out: str, settings: dict, rows: DataFrame, order: list[str]) -> StoredRun:
    """Store ``rows`` partitioned by campaign as a finished run of its own, each campaign in ``order``, NULLs last."""
    run = open_run(spark, out, settings, resume=False)
    if order:
        write_partitioned(rows.orderBy("campaign_id", *map(F.asc_nulls_last, order)), run.path)
    else:
        write_partitioned(rows, run.path, rebalance=True)
    run.finish()
    return run


def _stored_by_campaign(
    t: CrmTables, s: ReportSettings, job: str, rows: DataFrame, out: str, columns: list[str], order: list[str]
) -> DataFrame:
    """Store ``rows`` partitioned by campaign as a run of its own and read them back in order."""
    run = store_by_campaign(t.spark, out, {"job": job, **settings_record(s)}, rows, order)
    return read_partitioned(t.spark, run.path, rows.select(*columns).schema, order)


def remove_replaced_lists(replaced: StoredRun) -> DataFrame:
    """Delete a contact list that this process stored and a newer run has replaced; tell what is gone per campaign.

    ``rows_deleted`` and ``rows_kept`` count rows, ``people_erased`` the people of deleted rows whom the newest
    list has in no campaign, so that no stored list holds their details any more. A run that is unfinished or
    the newest, or was deleted before, is left alone.
    """
    spark, out = replaced.spark, replaced.out
    newest = current_run(spark, out)
    columns = "campaign_id long, entity_id long"
    kept = spark.read.schema(columns).option("basePath", newest).parquet(newest)
    old = spark.createDataFrame([], columns)
    if replaced.is_replaced():
        old = spark.read.schema(columns).option("basePath", replaced.path).parquet(replaced.path)
    erased = old.join(kept.select("entity_id"), "entity_id", "left_anti").distinct()
    # Stored, as the rows that it counts are deleted next.
    gone = stored_steps(new_output_dir(spark, "replaced-lists"))(
        old.groupBy("campaign_id").agg(F.count("*").alias("rows_deleted"))
        .join(erased.groupBy("campaign_id").agg(F.count("entity_id").alias("people_erased")), "campaign_id", "left")
    )
    replaced.remove_if_replaced()
    left = kept.groupBy("campaign_id").agg(F.count("*").alias("rows_kept"))
    numbers = ["rows_deleted", "rows_kept", "people_erased"]
    return gone.join(left, "campaign_id", "full").fillna(0, numbers).select("campaign_id", *numbers)


def _in_batch(df: DataFrame, batch: list[int]) -> DataFrame:
    return df.where(F.col("campaign_id").isin(batch))


def weekly_attrition_by_campaign(
    t: CrmTables, s: ReportSettings, out: str, batch_size: int | None = 20, resume: bool = True
) -> DataFrame:
    """Weekly attrition of every campaign, stored partitioned by campaign.

    The exits and first cards of all campaigns are computed in one pass over
    the logbook and notes and staged by campaign; each batch of campaigns
    then reads only its own staged partitions.
    """
    c = s.categories
    run = open_run(t.spark, out, {"job": "weekly_attrition", **settings_record(s)}, resume)
    every = all_campaign_ids(t)
    facts = reports.attrition_facts(
        t, every, c.authorization_card, c.not_in_unit, s.start_date, s.as_of, s.on_bad_date
    )
    staged = stage(facts, run)
    ids = reports.scope_ids(t, every)

    def compute(batch: list[int]) -> DataFrame:
        rows = reports.attrition_from_facts(
            _in_batch(staged["exits"], batch), _in_batch(staged["first_cards"], batch),
            _in_batch(ids, batch), s.start_date, s.as_of,
        )
        return rows.orderBy("campaign_id", "week_start")

    schema = compute([]).schema
    run_per_campaign(t.spark, compute, every, run, batch_size)
    run.finish()
    return read_partitioned(t.spark, run.path, schema, ["week_start"])


def campaign_roster_by_campaign(
    t: CrmTables, s: ReportSettings, out: str, batch_size: int | None = 20, resume: bool = True
) -> DataFrame:
    """The roster of every campaign, stored partitioned by campaign.

    Members, tag dimensions and latest cards of all campaigns are computed in
    one pass and staged by campaign; each batch reads its own partitions.
    Rows are range-sorted by (campaign, last name, first name) before the
    write, so a large campaign is split over many tasks and each stored file
    is in report order.
    """
    run = open_run(t.spark, out, {"job": "campaign_roster", **settings_record(s)}, resume)
    every = all_campaign_ids(t)
    inputs = reports.roster_inputs(t, every, s.categories, s.on_bad_date)
    staged = stage(inputs, run)

    def compute(batch: list[int]) -> DataFrame:
        rows = reports.roster_from_inputs(
            **{name: _in_batch(df, batch) for name, df in staged.items()}, categories=s.categories
        )
        return rows.orderBy("campaign_id", F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name"))

    schema = compute([]).schema
    run_per_campaign(t.spark, compute, every, run, batch_size)
    run.finish()
    return read_partitioned(t.spark, run.path, schema, ["last_name", "first_name"])


def hire_date_report_by_campaign(t: CrmTables, s: ReportSettings, out: str) -> DataFrame:
    """Hire-date classification of every campaign in one job, stored per campaign."""
    rows = reports.hire_date_report_rows(
        t, all_campaign_ids(t), s.hire_date_tag_id, s.categories.not_in_unit, s.cutoff_date, s.on_bad_date
    )
    return _stored_by_campaign(t, s, "hire_date_report", rows, out, ["campaign_id", *reports.HIRE_DATE_COLUMNS], [])


def name_index_by_campaign(t: CrmTables, s: ReportSettings, out: str) -> DataFrame:
    """Name lookup table of every campaign in one job, stored per campaign."""
    rows, order = reports.name_index_rows(t, all_campaign_ids(t)), ["last_name", "interact_id", "simplified_name", "match_key"]
    return _stored_by_campaign(t, s, "name_index", rows, out, ["campaign_id", *reports.NAME_INDEX_COLUMNS], order)


def contact_list_all_campaigns(t: CrmTables, s: ReportSettings, out: str) -> DataFrame:
    """The contact list over every campaign at once, stored per campaign.

    A suppressing tag in any campaign removes the person everywhere.
    """
    c = s.categories
    rows = reports.contact_list_rows(
        t, all_campaign_ids(t), c.do_not_contact, c.not_in_unit, s.slots, s.excluded_level, s.bad_status
    )
    return _stored_by_campaign(t, s, "contact_list", rows, out, rows.columns, ["last_name", "first_name"])


def card_signings_by_campaign(t: CrmTables, s: ReportSettings, out: str) -> DataFrame:
    """Weekly card signings of every campaign in one job, stored per campaign."""
    rows = reports.card_signings_rows(
        t, all_campaign_ids(t), s.categories.authorization_card, s.start_date, s.as_of, s.on_bad_date
    )
    return _stored_by_campaign(t, s, "card_signings", rows, out, ["campaign_id", *reports.SIGNING_COLUMNS], ["week_start"])
