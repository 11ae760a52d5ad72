"""Runnable jobs: each takes a Spark session and the folder of CRM tables.

Parameters not given are resolved from the tables (``resolve_settings``):
category ids by name, the hire-date tag, the largest campaign and the eight
largest. Scheduled jobs read notes with ``on_bad_date='null'`` so one
mistyped note cannot stop every report; ``card_note_quarantine`` lists those
notes for fixing. Jobs that store results write under the cluster's shared
folder (``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.dates import parse_note_date, timestamp_to_date, week_start
from campaignlens.functions.labels import (
    SOURCE_ADDED,
    SOURCE_NOTE,
    case_when,
    classify_by_cutoff,
)
from campaignlens.functions.names import display_key, letters_only, lower_trim, simplified_name
from campaignlens.operators import contacts as contact_ops
from campaignlens.operators import members as member_ops
from campaignlens.operators import names as name_ops
from campaignlens.operators import tags as tag_ops
from campaignlens.operators import timeline as time_ops
from campaignlens.plans import history, likelihood, matching, reports, runs, support
from campaignlens.plans.settings import ReportSettings, resolve_settings
from campaignlens.plans.storage import new_output_dir, stored_steps
from campaignlens.sources.crm import CrmTables, load_tables, stream_path, table_path, table_scan

JOB_ON_BAD_DATE = "null"


def _setup(spark: SparkSession, source: str, **overrides) -> tuple[CrmTables, ReportSettings]:
    t = load_tables(spark, source)
    overrides.setdefault("on_bad_date", JOB_ON_BAD_DATE)
    return t, resolve_settings(t, **overrides)


def _issues_and_events(t: CrmTables) -> list[int]:
    """Ids of the categories for issues people raised and events they came to."""
    named = F.lower(F.trim("name")).isin("issues", "events")
    return [r.id for r in t.tag_categories.where(named).select("id").collect()]


def _work_groups(s: ReportSettings) -> list[int]:
    """Ids of the categories that say where, when and as what people work."""
    return [c for name, c in s.categories.roster_dimensions().items() if name != "not_in_unit"]


# ------------------------------------------------------------------ reports


def run_hire_date_report(spark: SparkSession, source: str) -> DataFrame:
    """Hire-date classification of the largest campaign's members."""
    t, s = _setup(spark, source)
    return reports.hire_date_report(
        t, s.campaign_id, s.hire_date_tag_id, s.categories.not_in_unit, s.cutoff_date, s.on_bad_date
    )


def run_campaign_roster(spark: SparkSession, source: str) -> DataFrame:
    """Wide roster of the largest campaign."""
    t, s = _setup(spark, source)
    return reports.campaign_roster(t, s.campaign_id, s.categories, s.on_bad_date)


def run_contact_list(spark: SparkSession, source: str) -> DataFrame:
    """Contact list over the eight largest campaigns."""
    t, s = _setup(spark, source)
    c = s.categories
    return reports.contact_list(
        t, list(s.campaign_ids), c.do_not_contact, c.not_in_unit, s.slots, s.excluded_level, s.bad_status
    )


def run_name_index(spark: SparkSession, source: str) -> DataFrame:
    """Name lookup table of the largest campaign."""
    t, s = _setup(spark, source)
    return reports.name_index(t, s.campaign_id)


def run_weekly_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Weekly attrition of the largest campaign from the default start date to today."""
    t, s = _setup(spark, source)
    c = s.categories
    return reports.weekly_attrition(
        t, s.campaign_id, c.authorization_card, c.not_in_unit, s.start_date, s.as_of, s.on_bad_date
    )


def run_card_signings_by_week(spark: SparkSession, source: str) -> DataFrame:
    """Weekly card signings of the largest campaign's members, with the signed share."""
    t, s = _setup(spark, source)
    return reports.card_signings_by_week(
        t, s.campaign_id, s.categories.authorization_card, s.start_date, s.as_of, s.on_bad_date
    )


def run_campaign_support_summary(spark: SparkSession, source: str) -> DataFrame:
    """Members, signed share and live exits of every campaign as of today."""
    t, s = _setup(spark, source)
    return support.campaign_support_summary(t, s.categories, s.as_of, s.on_bad_date)


def run_support_by_work_group(spark: SparkSession, source: str) -> DataFrame:
    """Signed share of every campaign by department, shift and the other work dimensions."""
    t, s = _setup(spark, source)
    return support.support_by_work_group(t, s.categories, s.on_bad_date)


def run_signer_retention(spark: SparkSession, source: str) -> DataFrame:
    """Share of every campaign's signers still in the unit, by weeks since their first card."""
    t, s = _setup(spark, source)
    return support.signer_retention(t, s.categories, s.as_of, s.on_bad_date)


def run_work_groups_over_time(spark: SparkSession, source: str) -> DataFrame:
    """Headcount of every work group on every Monday from the default start date to today."""
    t, s = _setup(spark, source)
    return support.work_groups_over_time(t, s.categories, s.start_date, s.as_of)


def run_contact_list_changes(spark: SparkSession, source: str) -> DataFrame:
    """What changed on the contact list of all campaigns since the list in ``stored_contact_list``."""
    t, s = _setup(spark, source)
    earlier = spark.read.parquet(table_path(source, "stored_contact_list"))
    return support.contact_list_changes(t, earlier, runs.all_campaign_ids(t), s.categories, s.excluded_level, s.bad_status)


# ------------------------------------------------------------------ tags and cards


def _card_dates(t: CrmTables, s: ReportSettings) -> DataFrame:
    return tag_ops.card_dates(t, s.campaign_id, s.categories.authorization_card, s.on_bad_date)


def run_card_dates(spark: SparkSession, source: str) -> DataFrame:
    """Each note on a live card tag in the largest campaign, as a date."""
    t, s = _setup(spark, source)
    return _card_dates(t, s).drop("campaign_id")


def run_first_card_date(spark: SparkSession, source: str) -> DataFrame:
    """Earliest card date per person in the largest campaign."""
    t, s = _setup(spark, source)
    return tag_ops.first_card_date(_card_dates(t, s))


def run_latest_card_date(spark: SparkSession, source: str) -> DataFrame:
    """Latest card date per person in the largest campaign."""
    t, s = _setup(spark, source)
    return tag_ops.latest_card_date(_card_dates(t, s))


def run_active_tags(spark: SparkSession, source: str) -> DataFrame:
    """Live do-not-contact and exit tags in the eight largest campaigns."""
    t, s = _setup(spark, source)
    c = s.categories
    return tag_ops.active_tags(t, list(s.campaign_ids), [c.do_not_contact, c.not_in_unit])


def run_pivot_tag_flags(spark: SparkSession, source: str) -> DataFrame:
    """Greatest live do-not-contact and exit tag per person in the eight largest campaigns."""
    t, s = _setup(spark, source)
    c = s.categories
    return tag_ops.pivot_tag_flags(
        t, list(s.campaign_ids), {"do_not_contact": c.do_not_contact, "not_in_unit": c.not_in_unit}
    )


def run_reported_hire_dates(spark: SparkSession, source: str) -> DataFrame:
    """Members' live hire-date tags (any campaign) with note dates, largest campaign."""
    t, s = _setup(spark, source)
    members = member_ops.member_rows(t, s.campaign_id)
    return tag_ops.reported_hire_dates(t, members, s.hire_date_tag_id, s.on_bad_date).drop("campaign_id")


def run_tagged_people(spark: SparkSession, source: str) -> DataFrame:
    """People with a live exit tag in the largest campaign."""
    t, s = _setup(spark, source)
    return tag_ops.tagged_people(t, s.campaign_id, s.categories.not_in_unit).drop("campaign_id")


def run_attach_tag_dimensions(spark: SparkSession, source: str) -> DataFrame:
    """Largest campaign's members widened by the seven tag dimensions."""
    t, s = _setup(spark, source)
    members = member_ops.member_rows(t, s.campaign_id).select("campaign_id", "entity_id")
    dims = reports.roster_dimensions(s.categories)
    wide = tag_ops.attach_tag_dimensions(members, tag_ops.dimension_values(t, s.campaign_id, dims), dims)
    return wide.select(
        "entity_id", "department", "work_area", "classification", "not_in_unit", "niu_updated_at",
        "shift", "subprocess",
        "subprocess_area",
    )


def run_card_note_quarantine(spark: SparkSession, source: str) -> DataFrame:
    """Unreadable notes on live card and hire-date tags of every campaign, stored."""
    t, s = _setup(spark, source)
    out = new_output_dir(spark, "card_note_quarantine")
    return runs.store_quarantine(
        t, None, s.categories.authorization_card, s.hire_date_tag_id, out
    )


# ------------------------------------------------------------------ timeline


def _exits_with_cards(t: CrmTables, s: ReportSettings) -> DataFrame:
    c = s.categories
    exits = time_ops.exit_rows(t, s.campaign_id, c.not_in_unit)
    cards = tag_ops.first_card_date(_card_dates(t, s), by_campaign=True)
    return time_ops.exits_with_first_card(exits, cards)


def run_exits_with_first_card(spark: SparkSession, source: str) -> DataFrame:
    """Each live exit in the largest campaign with its week and first card date."""
    t, s = _setup(spark, source)
    return _exits_with_cards(t, s).select(
        "logbook_id", "taggable_id", "exit_date", "week_start", "card_signing_date"
    )


def run_split_by_event_order(spark: SparkSession, source: str) -> DataFrame:
    """Each live exit in the largest campaign, marked if a first card came strictly before."""
    t, s = _setup(spark, source)
    marked = time_ops.split_by_event_order(_exits_with_cards(t, s), "exit_date", "card_signing_date")
    return marked.select(
        "logbook_id", "taggable_id", "exit_date",
        F.col("card_signing_date").alias("first_card_date"), "signed_before",
    )


def run_weekly_exits_by_class(spark: SparkSession, source: str) -> DataFrame:
    """Distinct people per week with exits, by card order, largest campaign, no calendar."""
    t, s = _setup(spark, source)
    return time_ops.weekly_exits_by_class(_exits_with_cards(t, s))


def run_weekly_exit_totals(spark: SparkSession, source: str) -> DataFrame:
    """Distinct people with an exit per week, largest campaign."""
    t, s = _setup(spark, source)
    return time_ops.weekly_exit_totals(time_ops.exit_rows(t, s.campaign_id, s.categories.not_in_unit))


def run_fill_missing_weeks(spark: SparkSession, source: str) -> DataFrame:
    """Weekly people with an exit in the largest campaign on the full calendar."""
    t, s = _setup(spark, source)
    counts = time_ops.scoped_exit_counts(t, s.campaign_id, s.categories.not_in_unit)
    counts = counts.withColumnRenamed("total", "exits")
    spine = time_ops.spine_for(spark, s.campaign_id, s.start_date, s.as_of)
    return time_ops.fill_missing_weeks(spine, counts, ["exits"], ["campaign_id"]).select(
        "week_start", "exits"
    ).orderBy("week_start")


def run_zero_fill(spark: SparkSession, source: str) -> DataFrame:
    """Live exit tags per campaign, zero for campaigns without any."""
    t, s = _setup(spark, source)
    return time_ops.exits_per_campaign(t, s.categories.not_in_unit)


def run_week_start(spark: SparkSession, source: str) -> DataFrame:
    """The Monday on or before each logbook row's creation date."""
    t = load_tables(spark, source)
    return t.logbook.select("id", week_start("created_at").alias("week_start"))


def run_timestamp_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Calendar dates of logbook creation and update times."""
    t = load_tables(spark, source)
    return t.logbook.select(
        "id",
        timestamp_to_date("created_at").alias("created_date"),
        timestamp_to_date("updated_at").alias("updated_date"),
    )


def run_note_to_date(spark: SparkSession, source: str) -> DataFrame:
    """Every note's text read as a date where it is one (never fails)."""
    t = load_tables(spark, source)
    return t.notes.select("id", parse_note_date("text").alias("note_date"))


# ------------------------------------------------------------------ members


def run_campaign_members(spark: SparkSession, source: str) -> DataFrame:
    """Members of the largest campaign."""
    t, s = _setup(spark, source)
    return member_ops.campaign_members(t, s.campaign_id)


def run_multi_campaign_members(spark: SparkSession, source: str) -> DataFrame:
    """Members of the eight largest campaigns with campaign names."""
    t, s = _setup(spark, source)
    return member_ops.multi_campaign_members(t, list(s.campaign_ids))


def run_contacts_of_members(spark: SparkSession, source: str) -> DataFrame:
    """Email rows of members of the eight largest campaigns."""
    t, s = _setup(spark, source)
    return member_ops.contacts_of_members(t.emails, member_ops.member_ids(t, list(s.campaign_ids)))


def run_suppress_tagged(spark: SparkSession, source: str) -> DataFrame:
    """Memberships of the eight largest campaigns without suppressing tags."""
    t, s = _setup(spark, source)
    c = s.categories
    scope = list(s.campaign_ids)
    members = member_ops.multi_campaign_members(t, scope)
    sup = member_ops.suppressing_tags(t, scope, [c.do_not_contact, c.not_in_unit])
    return member_ops.suppress_tagged(members, sup).select(
        "entity_id", "campaign_id", "campaign_name", "latest_assessment_level"
    )


def run_filter_in_list(spark: SparkSession, source: str) -> DataFrame:
    """Membership rows of the eight largest campaigns."""
    t, s = _setup(spark, source)
    return t.memberships.where(F.col("campaign_id").isin(list(s.campaign_ids)))


def run_sort_report(spark: SparkSession, source: str) -> DataFrame:
    """Members of the largest campaign in last-name, first-name order."""
    t, s = _setup(spark, source)
    return member_ops.campaign_members(t, s.campaign_id).select(
        "entity_id", "first_name", "last_name"
    ).orderBy(F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name"))


def run_reuse_subquery(spark: SparkSession, source: str) -> DataFrame:
    """Per member of the largest campaign, counts of distinct usable emails and phones.

    One member DataFrame feeds three later steps: both contact semi joins
    and the final join.
    """
    t, s = _setup(spark, source)
    members = member_ops.campaign_members(t, s.campaign_id).select("entity_id").distinct()

    def usable_count(contacts: DataFrame, value: str, name: str) -> DataFrame:
        scoped = member_ops.contacts_of_members(contacts, members)
        distinct = contact_ops.distinct_contacts(scoped, value, s.bad_status)
        return distinct.groupBy(F.col("owner_id").alias("entity_id")).agg(
            F.count(F.lit(1)).alias(name)
        )

    emails = usable_count(t.emails, "email", "usable_emails")
    phones = usable_count(t.phones, "number", "usable_phones")
    out = members.join(emails, "entity_id", "left").join(phones, "entity_id", "left")
    return out.select(
        "entity_id",
        F.coalesce("usable_emails", F.lit(0).cast("bigint")).alias("usable_emails"),
        F.coalesce("usable_phones", F.lit(0).cast("bigint")).alias("usable_phones"),
    )


# ------------------------------------------------------------------ contacts


def run_exclude_value(spark: SparkSession, source: str) -> DataFrame:
    """Email rows with a known status other than the bad one."""
    t, s = _setup(spark, source)
    return contact_ops.usable(t.emails, s.bad_status)


def run_distinct_contacts(spark: SparkSession, source: str) -> DataFrame:
    """Distinct usable email values per owner with when each was last seen."""
    t, s = _setup(spark, source)
    return contact_ops.distinct_contacts(t.emails, "email", s.bad_status)


def run_rank_by_recency(spark: SparkSession, source: str) -> DataFrame:
    """Each owner's distinct usable emails numbered newest first."""
    t, s = _setup(spark, source)
    return contact_ops.rank_by_recency(contact_ops.distinct_contacts(t.emails, "email", s.bad_status), "email")


def run_top_n_per_owner(spark: SparkSession, source: str) -> DataFrame:
    """Each owner's newest distinct usable emails, at most ``slots`` of them."""
    t, s = _setup(spark, source)
    ranked = contact_ops.rank_by_recency(contact_ops.distinct_contacts(t.emails, "email", s.bad_status), "email")
    return contact_ops.top_n_per_owner(ranked, s.slots).select("owner_id", "rn", "email", "last_seen")


def run_email_slots(spark: SparkSession, source: str) -> DataFrame:
    """Newest usable emails of members of the eight largest campaigns, in slots."""
    t, s = _setup(spark, source)
    members = member_ops.member_ids(t, list(s.campaign_ids))
    return contact_ops.contact_slots(t.emails, members, "email", "email", s.slots, s.bad_status)


def run_phone_slots(spark: SparkSession, source: str) -> DataFrame:
    """Newest usable phone numbers of members of the eight largest campaigns, in slots."""
    t, s = _setup(spark, source)
    members = member_ops.member_ids(t, list(s.campaign_ids))
    return contact_ops.contact_slots(t.phones, members, "number", "phone", s.slots, s.bad_status)


# ------------------------------------------------------------------ names


def _variants(t: CrmTables, s: ReportSettings) -> DataFrame:
    return name_ops.name_variants(member_ops.member_rows(t, s.campaign_id))


def run_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """All four prioritized name forms of the largest campaign's members."""
    t, s = _setup(spark, source)
    return _variants(t, s)


def run_dedupe_by_priority(spark: SparkSession, source: str) -> DataFrame:
    """Best name variant per external id and normalized key, largest campaign."""
    t, s = _setup(spark, source)
    return name_ops.dedupe_by_priority(_variants(t, s))


def run_count_per_partition(spark: SparkSession, source: str) -> DataFrame:
    """Number of kept name keys per external id, largest campaign."""
    t, s = _setup(spark, source)
    return name_ops.count_per_partition(name_ops.dedupe_by_priority(_variants(t, s)))


def run_lower_trim(spark: SparkSession, source: str) -> DataFrame:
    """Lower-cased, trimmed last names."""
    t = load_tables(spark, source)
    return t.entities.select("id", lower_trim("last_name").alias("value"))


def run_letters_only(spark: SparkSession, source: str) -> DataFrame:
    """Last names with every character outside a-z deleted."""
    t = load_tables(spark, source)
    return t.entities.select("id", letters_only("last_name").alias("value"))


def run_simplified_name(spark: SparkSession, source: str) -> DataFrame:
    """Normalized first-plus-last name key per person."""
    t = load_tables(spark, source)
    return t.entities.select("id", simplified_name("first_name", "last_name").alias("value"))


def run_display_key(spark: SparkSession, source: str) -> DataFrame:
    """'first last' and 'last, first' per person."""
    t = load_tables(spark, source)
    return t.entities.select(
        "id",
        display_key(" ", "first_name", "last_name").alias("full_name"),
        display_key(", ", "last_name", "first_name").alias("last_first"),
    )


def run_require_not_null(spark: SparkSession, source: str) -> DataFrame:
    """People whose first and last names are both present."""
    t = load_tables(spark, source)
    return t.entities.dropna(subset=["first_name", "last_name"]).select(
        "id", "interact_id", "first_name", "last_name"
    )


def run_project_columns(spark: SparkSession, source: str) -> DataFrame:
    """Person columns renamed and repeated for a lookup export."""
    t = load_tables(spark, source)
    return t.entities.select(
        F.col("id").alias("entity_id"),
        "interact_id",
        "first_name",
        "last_name",
        F.col("interact_id").alias("interact_id_for_lookups"),
        F.lit("entities").alias("source"),
    )


def run_shared_name_keys(spark: SparkSession, source: str) -> DataFrame:
    """People of the two largest campaigns whose name indexes share a key."""
    t, s = _setup(spark, source)
    ids = list(s.campaign_ids)
    other = ids[1] if len(ids) > 1 else ids[0]
    return reports.shared_name_keys(t, ids[0], other)


def run_duplicate_people(spark: SparkSession, source: str) -> DataFrame:
    """Person records that belong to the same person."""
    return matching.duplicate_people(load_tables(spark, source), stored_steps(new_output_dir(spark, "duplicate_people")))


def run_outside_name_matches(spark: SparkSession, source: str) -> DataFrame:
    """Names of the table ``outside_names`` with their candidates in their campaign."""
    names = spark.read.parquet(table_path(source, "outside_names"))
    return matching.outside_name_matches(load_tables(spark, source), names)


def run_merged_people(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The tables stored again with duplicate records merged; one row per person."""
    out = output or new_output_dir(spark, "merged_people")
    return matching.merged_people(load_tables(spark, source), out, stored_steps(new_output_dir(spark, "merged_people_steps")))


def run_paths_to_exit(spark: SparkSession, source: str) -> DataFrame:
    """Sequences of issues, events and card signings that people had before they left."""
    t, s = _setup(spark, source)
    keep = stored_steps(new_output_dir(spark, "paths_to_exit"))
    return history.paths_to_exit(t, s.categories.not_in_unit, [*_issues_and_events(t), s.categories.authorization_card], keep)


def run_signing_likelihood(spark: SparkSession, source: str) -> DataFrame:
    """How likely each member without a card is to sign, for planning whom to visit first."""
    t, s = _setup(spark, source)
    traits = [*_work_groups(s), *_issues_and_events(t)]
    keep = stored_steps(new_output_dir(spark, "signing_likelihood"))
    return likelihood.signing_likelihood(t, runs.all_campaign_ids(t), s.categories, traits, keep, s.on_bad_date)


def run_close_name_matches(spark: SparkSession, source: str) -> DataFrame:
    """Names of the table ``outside_names`` that their campaign knows only with one typo."""
    names = spark.read.parquet(table_path(source, "outside_names"))
    return matching.close_name_matches(load_tables(spark, source), names, stored_steps(new_output_dir(spark, "close_name_matches")))


# ------------------------------------------------------------------ hire dates


def run_attach_parameters(spark: SparkSession, source: str) -> DataFrame:
    """Largest campaign's member rows with the cutoff date attached as a constant."""
    t, s = _setup(spark, source)
    members = member_ops.campaign_members(t, s.campaign_id)
    return members.select(
        "entity_id",
        timestamp_to_date("created_at").alias("added_date"),
        F.lit(s.cutoff_date).alias("cutoff_date"),
    )


def run_classify_by_cutoff(spark: SparkSession, source: str) -> DataFrame:
    """Each membership of the largest campaign labelled before or after the cutoff."""
    t, s = _setup(spark, source)
    rows = t.memberships.where(F.col("campaign_id") == F.lit(s.campaign_id))
    added = timestamp_to_date("created_at")
    return rows.select(
        "entity_id", added.alias("added_date"), classify_by_cutoff(added, s.cutoff_date).alias("label")
    )


def run_resolve_with_source(spark: SparkSession, source: str) -> DataFrame:
    """Members' hire date from the note, else the date added, with its source."""
    t, s = _setup(spark, source)
    rows = reports.resolved_hire_dates(t, s.campaign_id, s.hire_date_tag_id, s.on_bad_date)
    return rows.select("id", "reported_date", "added_date", "best_date", "source")


def run_case_when(spark: SparkSession, source: str) -> DataFrame:
    """Hire-date source and filing side as nested searched CASE expressions.

    The filing side tests the outcome of the inner CASE that picks the date,
    as a report writer would without a helper column.
    """
    t, s = _setup(spark, source)
    rows = reports.resolved_hire_dates(t, s.campaign_id, s.hire_date_tag_id, s.on_bad_date)
    reported, added = F.col("reported_date"), F.col("added_date")
    best = case_when([(reported.isNotNull(), reported)], otherwise=added)
    side = case_when([(best < F.lit(s.cutoff_date), "Before Filing")], otherwise="After Filing")
    label = case_when([(reported.isNotNull(), SOURCE_NOTE)], otherwise=SOURCE_ADDED)
    return rows.select(
        "id", best.alias("hire_date_best_guess"), side.alias("hired_before_or_after_filing"),
        label.alias("hire_date_source"),
    )


# ------------------------------------------------------------------ logbook


def run_table_scan(spark: SparkSession, source: str) -> DataFrame:
    """The logbook in its declared schema."""
    return table_scan(spark, source, "taggable_logbook")


def run_live_rows(spark: SparkSession, source: str) -> DataFrame:
    """Logbook rows that are not soft-deleted."""
    t = load_tables(spark, source)
    return tag_ops.live_rows(t.logbook).drop("deleted_at")


def run_filter_equals(spark: SparkSession, source: str) -> DataFrame:
    """Logbook rows of the largest campaign carrying the hire-date tag."""
    t, s = _setup(spark, source)
    return t.logbook.where(
        (F.col("campaign_id") == F.lit(s.campaign_id)) & (F.col("tag_id") == F.lit(s.hire_date_tag_id))
    )


# ------------------------------------------------------------------ stored runs
#
# ``output`` names the folder to store in. Given again, it lets a stopped run go
# on and a finished one be replaced; without it, every call has a new folder.


def run_crm_tables_load(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Read, check and store the nine CRM tables; rows per table."""
    return runs.crm_tables_load(spark, source, output or new_output_dir(spark, "crm_tables_load"))


def run_campaign_report_run(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """All five reports for the default settings, stored; rows per report."""
    t, s = _setup(spark, source)
    return runs.campaign_report_run(t, s, output or new_output_dir(spark, "campaign_report_run"))


def run_weekly_attrition_by_campaign(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Weekly attrition of every campaign, stored per campaign."""
    t, s = _setup(spark, source)
    return runs.weekly_attrition_by_campaign(t, s, output or new_output_dir(spark, "weekly_attrition_by_campaign"))


def run_campaign_roster_by_campaign(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Roster of every campaign, stored per campaign."""
    t, s = _setup(spark, source)
    return runs.campaign_roster_by_campaign(t, s, output or new_output_dir(spark, "campaign_roster_by_campaign"))


def run_hire_date_report_by_campaign(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Hire-date classification of every campaign, stored per campaign."""
    t, s = _setup(spark, source)
    return runs.hire_date_report_by_campaign(t, s, output or new_output_dir(spark, "hire_date_report_by_campaign"))


def run_name_index_by_campaign(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Name lookup table of every campaign, stored per campaign."""
    t, s = _setup(spark, source)
    return runs.name_index_by_campaign(t, s, output or new_output_dir(spark, "name_index_by_campaign"))


def run_card_signings_by_week_by_campaign(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Weekly card signings of every campaign, stored per campaign."""
    t, s = _setup(spark, source)
    return runs.card_signings_by_campaign(t, s, output or new_output_dir(spark, "card_signings_by_week_by_campaign"))


def run_contact_list_all_campaigns(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Contact list over every campaign at once, stored per campaign."""
    t, s = _setup(spark, source)
    return runs.contact_list_all_campaigns(t, s, output or new_output_dir(spark, "contact_list_all_campaigns"))


def run_weekly_attrition_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Weekly attrition of the largest campaign kept current from a logbook stream."""
    from campaignlens.streaming.attrition import run_attrition_stream

    t, s = _setup(spark, source)
    c = s.categories
    out = output or new_output_dir(spark, "weekly_attrition_stream")
    return run_attrition_stream(
        t, stream_path(source, "taggable_logbook"), out, s.campaign_id,
        c.authorization_card, c.not_in_unit, s.start_date, s.as_of, s.on_bad_date,
        base_path=source,
    )


def run_exit_alerts_stream(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Work groups that lose people fast, kept current from a logbook stream."""
    from campaignlens.streaming.exit_alerts import read_exit_alerts, start_exit_alerts

    t, s = _setup(spark, source)
    out = output or new_output_dir(spark, "exit_alerts_stream")
    start_exit_alerts(
        t, stream_path(source, "taggable_logbook"), out, s.categories.not_in_unit, _work_groups(s), base_path=source
    ).awaitTermination()
    return read_exit_alerts(spark, out)


__all__ = [name for name in dir() if name.startswith("run_")]
