"""Exits from the unit over time: weekly counts, first cards, calendar spines.

Weekly counts are distinct people per week. Spark plans a distinct count as
an aggregate on (week, person) followed by a count per week, so even a week
or a person holding a large share of the rows is spread over many tasks.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions.dates import report_period, timestamp_to_date, week_dates, week_start
from campaignlens.functions.labels import zero_fill
from campaignlens.operators.scope import Scope, in_scope
from campaignlens.operators.tags import active_tags
from campaignlens.sources.crm import CrmTables


def exit_rows(t: CrmTables, scope: Scope, exit_category_id: int) -> DataFrame:
    """Live exit-category logbook rows in scope with exit date and week.

    No membership or ``entities`` row is needed for an exit.
    """
    return active_tags(t, scope, [exit_category_id]).select(
        "logbook_id",
        "taggable_id",
        "campaign_id",
        timestamp_to_date("created_at").alias("exit_date"),
        week_start("created_at").alias("week_start"),
    )


def exits_with_first_card(exits: DataFrame, first_cards: DataFrame) -> DataFrame:
    """Attach each person's first card date (or NULL) to their exits.

    ``first_cards`` has ``campaign_id``, ``id`` and ``card_signing_date``;
    the join is on campaign and person, so cards of one campaign never touch
    another's exits.
    """
    cards = first_cards.select(
        "campaign_id", F.col("id").alias("taggable_id"), "card_signing_date"
    )
    return exits.join(cards, ["campaign_id", "taggable_id"], "left")


def signed_before(event: Column | str, milestone: Column | str) -> Column:
    """True when a milestone exists and the event is strictly after it.

    Same day, milestone later, or no milestone are all false.
    """
    e = F.col(event) if isinstance(event, str) else event
    m = F.col(milestone) if isinstance(milestone, str) else milestone
    return F.coalesce(m.isNotNull() & (e > m), F.lit(False))


def split_by_event_order(df: DataFrame, event: str, milestone: str, flag: str = "signed_before") -> DataFrame:
    """Add a boolean column marking events that follow a strictly earlier milestone."""
    return df.withColumn(flag, signed_before(event, milestone))


def weekly_exits_by_class(exits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct people per week leaving after an earlier first card, and others.

    ``exits`` has ``week_start``, ``taggable_id``, ``exit_date`` and
    ``card_signing_date``. One person can count in both columns of a week.
    Only weeks with exits get a row.
    """
    flag = signed_before("exit_date", "card_signing_date")
    person = F.col("taggable_id")
    return exits.groupBy(*(keys or []), "week_start").agg(
        F.count_distinct(F.when(flag, person)).alias("signed_then_removed"),
        F.count_distinct(F.when(~flag, person)).alias("removed_without_card"),
    )


def weekly_exit_totals(exits: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Distinct people with an exit per week, for weeks that have exits."""
    return exits.groupBy(*(keys or []), "week_start").agg(
        F.count_distinct("taggable_id").alias("total")
    )


def campaign_week_spine(
    campaigns: DataFrame, start_date: str | _dt.date, as_of: str | _dt.date | None
) -> DataFrame:
    """Every (campaign_id, Monday) of the calendar, one generator per campaign row.

    ``campaigns`` has a ``campaign_id`` column; the weeks are generated from
    literals, so the spine costs a scan of the campaign ids only.
    """
    period = report_period(start_date, as_of)
    return campaigns.select(
        "campaign_id", week_dates(F.lit(period.start), F.lit(period.end)).alias("week_start")
    )


def fill_missing_weeks(
    spine: DataFrame, counts: DataFrame, value_columns: list[str], keys: list[str] | None = None
) -> DataFrame:
    """Left join counts onto the calendar and turn missing counts into 0.

    Counts of weeks outside the spine vanish. The counts side is at most one
    row per (key, week), so adaptive execution broadcasts it when small.
    """
    join_keys = (keys or []) + ["week_start"]
    joined = spine.join(counts, join_keys, "left")
    return joined.select(*join_keys, *[zero_fill(c).alias(c) for c in value_columns])


def exits_per_campaign(t: CrmTables, exit_category_id: int) -> DataFrame:
    """Live exit rows per campaign for every campaign, 0 where there are none.

    The logbook is aggregated per campaign (partial aggregation before the
    shuffle, so a hot campaign costs one row per task) before it meets the
    campaign list.
    """
    counts = (
        active_tags(t, None, [exit_category_id])
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("exits"))
    )
    campaigns = t.campaigns.select(F.col("id").alias("campaign_id"))
    return campaigns.join(counts, "campaign_id", "left").select(
        "campaign_id", zero_fill("exits").alias("exits")
    )


def scoped_exit_counts(t: CrmTables, scope: Scope, exit_category_id: int) -> DataFrame:
    """Distinct people with a live exit per (campaign, week) in scope."""
    return weekly_exit_totals(exit_rows(t, scope, exit_category_id), ["campaign_id"])


def spine_for(spark: SparkSession, campaign_id: int, start_date, as_of) -> DataFrame:
    """The calendar of one campaign as (campaign_id, week_start)."""
    ids = spark.range(1).select(F.lit(campaign_id).cast("bigint").alias("campaign_id"))
    return campaign_week_spine(ids, start_date, as_of)


__all__ = [
    "campaign_week_spine",
    "exit_rows",
    "exits_per_campaign",
    "exits_with_first_card",
    "fill_missing_weeks",
    "in_scope",
    "scoped_exit_counts",
    "signed_before",
    "spine_for",
    "split_by_event_order",
    "weekly_exit_totals",
    "weekly_exits_by_class",
]
