"""The five campaign reports.

Each report is written once over a campaign *scope* (one id, a list, or all
campaigns) and keeps ``campaign_id`` as part of every key, so the per-campaign
variants run all campaigns in one job instead of looping on the driver. The
public single-campaign functions drop that column. Every function returns a
lazy DataFrame; nothing runs until the caller acts on it.

Joins are on the person id (with campaign), never on the campaign alone: one
campaign may hold a large share of all rows, and keying shuffles by person
spreads it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.dates import report_period, timestamp_to_date, to_date_value
from campaignlens.functions.labels import (
    SOURCE_ADDED,
    SOURCE_NOTE,
    classify_by_cutoff,
    resolve_with_source,
)
from campaignlens.functions.names import display_key
from campaignlens.operators.contacts import contact_slots
from campaignlens.operators.members import (
    member_rows,
    multi_campaign_members,
    suppress_tagged,
    suppressing_tags,
)
from campaignlens.operators.names import dedupe_by_priority, name_variants, with_partition_count
from campaignlens.operators.scope import Scope, as_list, in_scope
from campaignlens.operators.tags import (
    Dimension,
    active_tags,
    attach_tag_dimensions,
    card_dates,
    dimension_values,
    first_card_date,
    latest_card_date,
    reported_hire_dates,
)
from campaignlens.operators.timeline import (
    campaign_week_spine,
    exit_rows,
    exits_with_first_card,
    fill_missing_weeks,
    weekly_exits_by_class,
)
from campaignlens.plans.settings import Categories
from campaignlens.sources.crm import CrmTables

HIRE_DATE_COLUMNS = [
    "last_name", "first_name", "hire_date_best_guess", "hired_before_or_after_filing",
    "hire_date_source", "not_in_unit_tag", "ce_tag_created_at",
    "self_reported_auth_card_hire_date", "id",
]
ROSTER_COLUMNS = [
    "interact_id", "entity_id", "first_name", "last_name", "middle_name", "nickname",
    "department", "work_area", "classification", "subprocess", "subprocess_area", "shift",
    "latest_assessment_level", "not_in_unit", "niu_updated_at", "unique_key_end",
    "latest_card_date", "last_first_name", "interact_id_for_lookups",
]
CONTACT_COLUMNS = [
    "entity_id", "interact_id", "first_name", "last_name", "campaign_name", "campaign_id",
    "latest_assessment_level",
]
NAME_INDEX_COLUMNS = [
    "interact_id", "simplified_name", "match_key", "last_name", "first_name", "abid_count",
]
ATTRITION_COLUMNS = ["week_start", "signed_then_removed", "removed_without_card"]


def _asc(*cols: str) -> list:
    return [F.asc_nulls_last(c) for c in cols]


# ---------------------------------------------------------------- hire dates


def resolved_hire_dates(
    t: CrmTables, scope: Scope, hire_date_tag_id: int, on_bad_date: str = "raise"
) -> DataFrame:
    """Member rows × the person's hire rows (or one empty), with the chosen date.

    Columns: ``campaign_id``, ``id``, ``first_name``, ``last_name``,
    ``reported_date``, ``added_date``, ``best_date``, ``source``.
    """
    members = member_rows(t, scope)
    added = members.select(
        "campaign_id",
        F.col("entity_id").alias("id"),
        "first_name",
        "last_name",
        timestamp_to_date("created_at").alias("added_date"),
    )
    hires = reported_hire_dates(
        t,
        members.select("campaign_id", "entity_id", "interact_id", "first_name", "last_name"),
        hire_date_tag_id,
        on_bad_date,
    ).select("campaign_id", "id", F.col("hire_date").alias("reported_date"))
    joined = added.join(hires, ["campaign_id", "id"], "left")
    best, source = resolve_with_source([(SOURCE_NOTE, "reported_date"), (SOURCE_ADDED, "added_date")])
    return joined.select(
        "campaign_id", "id", "first_name", "last_name", "reported_date", "added_date",
        best.alias("best_date"), source.alias("source"),
    )


def hire_date_report_rows(
    t: CrmTables,
    scope: Scope,
    hire_date_tag_id: int,
    exit_category_id: int,
    cutoff_date: str | _dt.date = "2025-01-06",
    on_bad_date: str = "raise",
) -> DataFrame:
    """Hire-date classification for the campaigns in scope (keeps ``campaign_id``)."""
    resolved = resolved_hire_dates(t, scope, hire_date_tag_id, on_bad_date)
    exits = active_tags(t, scope, [exit_category_id]).select(
        "campaign_id", F.col("taggable_id").alias("id"), F.col("tag_name").alias("not_in_unit_tag")
    )
    joined = resolved.join(exits, ["campaign_id", "id"], "left")
    return joined.select(
        "campaign_id",
        "last_name",
        "first_name",
        F.col("best_date").alias("hire_date_best_guess"),
        classify_by_cutoff("best_date", to_date_value(cutoff_date)).alias("hired_before_or_after_filing"),
        F.col("source").alias("hire_date_source"),
        "not_in_unit_tag",
        F.col("added_date").alias("ce_tag_created_at"),
        F.col("reported_date").alias("self_reported_auth_card_hire_date"),
        "id",
    )


def hire_date_report(
    t: CrmTables,
    campaign_id: int,
    hire_date_tag_id: int,
    exit_category_id: int,
    cutoff_date: str | _dt.date = "2025-01-06",
    on_bad_date: str = "raise",
) -> DataFrame:
    """For each member of one campaign: best-guess hire date, its source, its side
    of the filing cutoff and any live exit tag.

    One row per member row × hire rows × exit rows; unordered.
    """
    rows = hire_date_report_rows(t, campaign_id, hire_date_tag_id, exit_category_id, cutoff_date, on_bad_date)
    return rows.select(*HIRE_DATE_COLUMNS)


# ---------------------------------------------------------------- roster


def roster_dimensions(categories: Categories) -> dict[str, Dimension]:
    """The seven roster dimensions; the exit dimension keeps its row's update date."""
    return {
        name: Dimension(category, {"updated_at": "niu_updated_at"}, dates_only=True)
        if name == "not_in_unit"
        else Dimension(category)
        for name, category in categories.roster_dimensions().items()
    }


def roster_inputs(
    t: CrmTables, scope: Scope, categories: Categories, on_bad_date: str = "raise"
) -> dict[str, DataFrame]:
    """What the roster is assembled from, each keyed by (campaign, person).

    ``members`` (membership rows with names), ``values`` (the seven tag
    dimensions as arrays, one logbook scan) and ``cards`` (latest card date).
    """
    members = member_rows(t, scope).select(
        "campaign_id", "entity_id", "interact_id", "first_name", "last_name", "middle_name",
        "nickname", "latest_assessment_level",
    )
    values = dimension_values(t, scope, roster_dimensions(categories))
    cards = latest_card_date(
        card_dates(t, scope, categories.authorization_card, on_bad_date), by_campaign=True
    ).withColumnRenamed("person_id", "entity_id")
    return {"members": members, "values": values, "cards": cards}


def roster_from_inputs(
    members: DataFrame, values: DataFrame, cards: DataFrame, categories: Categories
) -> DataFrame:
    """The wide roster rows (with ``campaign_id``) from ``roster_inputs``, unsorted."""
    wide = attach_tag_dimensions(members, values, roster_dimensions(categories))
    wide = wide.join(cards, ["campaign_id", "entity_id"], "left")
    return wide.select(
        "campaign_id",
        "interact_id", "entity_id", "first_name", "last_name", "middle_name", "nickname",
        "department", "work_area", "classification", "subprocess", "subprocess_area", "shift",
        "latest_assessment_level", "not_in_unit", "niu_updated_at",
        display_key(
            " | ",
            display_key(" ", "first_name", "last_name"),
            "department", "work_area", "shift", "entity_id",
        ).alias("unique_key_end"),
        "latest_card_date",
        display_key(", ", "last_name", "first_name").alias("last_first_name"),
        F.col("interact_id").alias("interact_id_for_lookups"),
    )


def campaign_roster_rows(
    t: CrmTables, scope: Scope, categories: Categories, on_bad_date: str = "raise"
) -> DataFrame:
    """The wide roster for the campaigns in scope (keeps ``campaign_id``), unsorted."""
    return roster_from_inputs(**roster_inputs(t, scope, categories, on_bad_date), categories=categories)


def campaign_roster(
    t: CrmTables, campaign_id: int, categories: Categories, on_bad_date: str = "raise"
) -> DataFrame:
    """Wide roster of one campaign's members: seven tag dimensions (every
    combination of live tags), exit tag with its update date, latest card date
    and display keys, sorted by last then first name (NULLs last)."""
    rows = campaign_roster_rows(t, campaign_id, categories, on_bad_date)
    return rows.select(*ROSTER_COLUMNS).orderBy(*_asc("last_name", "first_name"))


# ---------------------------------------------------------------- contacts


def contact_list_rows(
    t: CrmTables,
    scope: Scope,
    do_not_contact_category_id: int,
    exit_category_id: int,
    slots: int = 4,
    excluded_level: int = 4,
    bad_status: str = "bad",
) -> DataFrame:
    """Contactable memberships in scope with slot columns, unsorted.

    A person with a live, named do-not-contact or exit tag in any campaign of
    the scope loses all rows; the assessment filter is per membership (NULL
    levels drop too).
    """
    members = multi_campaign_members(t, scope)
    suppressors = suppressing_tags(t, scope, [do_not_contact_category_id, exit_category_id])
    kept = suppress_tagged(members, suppressors).where(
        F.col("latest_assessment_level") != F.lit(excluded_level)
    )
    # Contacts are looked up for every member of the listed campaigns at the
    # kept level: a superset of the kept people, read from one scan of the
    # memberships. The left joins from ``kept`` keep only kept people's slots.
    # Using ``kept`` itself would repeat the suppression, logbook scan
    # included, once per contact table.
    owners = t.memberships.where(
        in_scope("campaign_id", scope) & (F.col("latest_assessment_level") != F.lit(excluded_level))
    ).select("entity_id")
    emails = contact_slots(t.emails, owners, "email", "email", slots, bad_status)
    phones = contact_slots(t.phones, owners, "number", "phone", slots, bad_status)
    out = kept.join(emails, "entity_id", "left").join(phones, "entity_id", "left")
    slot_cols = [f"email_{i}" for i in range(1, slots + 1)] + [f"phone_{i}" for i in range(1, slots + 1)]
    return out.select(*CONTACT_COLUMNS, *slot_cols)


def contact_list(
    t: CrmTables,
    campaign_ids: Scope,
    do_not_contact_category_id: int,
    exit_category_id: int,
    slots: int = 4,
    excluded_level: int = 4,
    bad_status: str = "bad",
) -> DataFrame:
    """Contactable memberships across listed campaigns, each with the person's
    newest usable emails and phones pivoted into slots; sorted by campaign
    name, last name, first name (NULLs last)."""
    if campaign_ids is not None:
        campaign_ids = as_list(campaign_ids)
    rows = contact_list_rows(
        t, campaign_ids, do_not_contact_category_id, exit_category_id, slots, excluded_level, bad_status
    )
    return rows.orderBy(*_asc("campaign_name", "last_name", "first_name"))


# ---------------------------------------------------------------- names


def name_key_rows(t: CrmTables, scope: Scope) -> DataFrame:
    """The best variant per (campaign, external id, normalized key), without key counts."""
    members = member_rows(t, scope)
    variants = name_variants(members, keep=["campaign_id"])
    return dedupe_by_priority(variants, keys=["campaign_id"])


def name_index_rows(t: CrmTables, scope: Scope) -> DataFrame:
    """Normalized name keys per external id for the campaigns in scope, unsorted."""
    counted = with_partition_count(name_key_rows(t, scope), keys=["campaign_id"])
    return counted.select(
        "campaign_id",
        "interact_id",
        "simplified_name",
        display_key(" | ", "name_key", "interact_id").alias("match_key"),
        "last_name",
        "first_name",
        "abid_count",
    )


def name_index(t: CrmTables, campaign_id: int) -> DataFrame:
    """Lookup table of up to four normalized name keys per external person id in
    one campaign, sorted by last name, external id, key and match key."""
    rows = name_index_rows(t, campaign_id).select(*NAME_INDEX_COLUMNS)
    return rows.orderBy(*_asc("last_name", "interact_id", "simplified_name", "match_key"))


# ---------------------------------------------------------------- attrition


def attrition_facts(
    t: CrmTables,
    scope: Scope,
    card_category_id: int,
    exit_category_id: int,
    start_date: str | _dt.date = "2024-08-15",
    as_of: str | _dt.date | None = None,
    on_bad_date: str = "raise",
) -> dict[str, DataFrame]:
    """What weekly attrition is counted from, keyed by campaign and person.

    ``exits``: live exit rows whose week is on the calendar (exits outside
    it can never reach the output, so they go before any join).
    ``first_cards``: each person's first card date, over every card.
    """
    period = report_period(start_date, as_of)
    exits = exit_rows(t, scope, exit_category_id).where(period.in_calendar("week_start"))
    cards = first_card_date(card_dates(t, scope, card_category_id, on_bad_date), by_campaign=True)
    return {"exits": exits, "first_cards": cards}


def attrition_from_facts(
    exits: DataFrame,
    first_cards: DataFrame,
    campaign_ids: DataFrame,
    start_date: str | _dt.date = "2024-08-15",
    as_of: str | _dt.date | None = None,
) -> DataFrame:
    """Weekly attrition rows for the campaigns in ``campaign_ids`` (a ``campaign_id``
    column) on the complete calendar, from ``attrition_facts``."""
    period = report_period(start_date, as_of)
    counts = weekly_exits_by_class(exits_with_first_card(exits, first_cards), ["campaign_id"])
    spine = campaign_week_spine(campaign_ids, period.start, period.end)
    return fill_missing_weeks(
        spine, counts, ["signed_then_removed", "removed_without_card"], ["campaign_id"]
    )


def scope_ids(t: CrmTables, scope: Scope) -> DataFrame:
    """The campaigns of a scope as a ``campaign_id`` column (one literal row for one id)."""
    if isinstance(scope, int):
        return t.spark.range(1).select(F.lit(scope).cast("bigint").alias("campaign_id"))
    ids = t.campaigns.select(F.col("id").alias("campaign_id"))
    return ids if scope is None else ids.where(F.col("campaign_id").isin(as_list(scope)))


def weekly_attrition_rows(
    t: CrmTables,
    scope: Scope,
    card_category_id: int,
    exit_category_id: int,
    start_date: str | _dt.date = "2024-08-15",
    as_of: str | _dt.date | None = None,
    on_bad_date: str = "raise",
) -> DataFrame:
    """Weekly attrition for the campaigns in scope on a complete calendar."""
    facts = attrition_facts(t, scope, card_category_id, exit_category_id, start_date, as_of, on_bad_date)
    return attrition_from_facts(**facts, campaign_ids=scope_ids(t, scope), start_date=start_date, as_of=as_of)


def weekly_attrition(
    t: CrmTables,
    campaign_id: int,
    card_category_id: int,
    exit_category_id: int,
    start_date: str | _dt.date = "2024-08-15",
    as_of: str | _dt.date | None = None,
    on_bad_date: str = "raise",
) -> DataFrame:
    """Weekly count of people leaving one campaign's unit, split by whether they
    signed a card strictly before leaving; one row per Monday of the calendar,
    zeros kept, sorted by week."""
    rows = weekly_attrition_rows(
        t, campaign_id, card_category_id, exit_category_id, start_date, as_of, on_bad_date
    )
    return rows.select(*ATTRITION_COLUMNS).orderBy("week_start")


# ---------------------------------------------------------------- card signings

SIGNING_COLUMNS = ["week_start", "new_signers", "signed_total", "members", "signed_share"]


def card_signings_rows(
    t: CrmTables,
    scope: Scope,
    card_category_id: int,
    start_date: str | _dt.date = "2024-08-15",
    as_of: str | _dt.date | None = None,
    on_bad_date: str = "raise",
) -> DataFrame:
    """Card signings of members per week for the campaigns in scope (keeps ``campaign_id``).

    A member signs in the week of their first card date in that campaign
    (the first-card rule of weekly attrition). Per spine week:
    ``new_signers`` signing that week, ``signed_total`` signed on or before
    its Sunday (signers before the calendar included), ``members`` the
    campaign's distinct members and ``signed_share`` their ratio.

    Everything is aggregated per (campaign, week) before the calendar is
    joined; the running total and the member count are windows over one
    campaign's weeks only.
    """
    period = report_period(start_date, as_of)
    first_monday = period.first_monday
    members = member_rows(t, scope).select("campaign_id", "entity_id").distinct()
    cards = first_card_date(card_dates(t, scope, card_category_id, on_bad_date), by_campaign=True)
    signed = members.join(
        cards.select("campaign_id", F.col("id").alias("entity_id"), "card_signing_date"),
        ["campaign_id", "entity_id"],
    ).where(F.col("card_signing_date").isNotNull())
    week = F.trunc("card_signing_date", "week")
    signings = signed.select(
        "campaign_id",
        F.greatest(week, F.lit(first_monday)).alias("week_start"),
        F.when(week >= F.lit(first_monday), 1).otherwise(0).alias("new_signers"),
        F.lit(1).alias("signed_upto"),
        F.lit(0).alias("members"),
    )
    # Each campaign's member count rides along as one row at the first Monday,
    # so no join is needed to put it on every week.
    sizes = members.select(
        "campaign_id",
        F.lit(first_monday).alias("week_start"),
        F.lit(0).alias("new_signers"),
        F.lit(0).alias("signed_upto"),
        F.lit(1).alias("members"),
    )
    counts = signings.unionByName(sizes).groupBy("campaign_id", "week_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("new_signers", "signed_upto", "members")]
    )
    spine = campaign_week_spine(scope_ids(t, scope), period.start, period.end)
    filled = fill_missing_weeks(spine, counts, ["new_signers", "signed_upto", "members"], ["campaign_id"])
    campaign = Window.partitionBy("campaign_id")
    running = campaign.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = filled.select(
        "campaign_id", "week_start", "new_signers",
        F.sum("signed_upto").over(running).alias("signed_total"),
        F.max("members").over(campaign).alias("members"),
    )
    return out.select(
        "campaign_id", "week_start", "new_signers", "signed_total", "members",
        F.when(F.col("members") > 0, F.col("signed_total") / F.col("members")).alias("signed_share"),
    )


def card_signings_by_week(
    t: CrmTables,
    campaign_id: int,
    card_category_id: int,
    start_date: str | _dt.date = "2024-08-15",
    as_of: str | _dt.date | None = None,
    on_bad_date: str = "raise",
) -> DataFrame:
    """Per Monday of the calendar, one campaign's members who signed a first card that
    week, signed so far, all members and the signed share; sorted by week."""
    rows = card_signings_rows(t, campaign_id, card_category_id, start_date, as_of, on_bad_date)
    return rows.select(*SIGNING_COLUMNS).orderBy("week_start")


# ---------------------------------------------------------------- matching


def shared_name_keys(t: CrmTables, campaign_a: int, campaign_b: int) -> DataFrame:
    """People of two campaigns whose name indexes share a key: one row per key, campaign and external id.

    Reading the rows of one key shows who may be the same person. However many
    people share a common name, each is listed once per key. Rows without an
    external id take no part.
    """
    def side(campaign: int) -> DataFrame:
        rows = name_key_rows(t, campaign).where(F.col("interact_id").isNotNull())
        return rows.select(
            "simplified_name", F.lit(campaign).cast("bigint").alias("campaign_id"), "interact_id",
            display_key(" | ", "name_key", "interact_id").alias("match_key"),
        )

    a, b = side(campaign_a), side(campaign_b)
    both = a.select("simplified_name").distinct().join(b.select("simplified_name").distinct(), "simplified_name")
    return a.union(b).join(both, "simplified_name", "left_semi")
