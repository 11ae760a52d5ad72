"""Where a campaign stands: support by campaign and work group, how both last, and changed contacts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.functions.dates import report_period, timestamp_to_date, week_dates
from campaignlens.operators.scope import Scope
from campaignlens.operators.tags import active_tags, card_dates
from campaignlens.plans.reports import contact_list_rows
from campaignlens.plans.settings import Categories
from campaignlens.sources.crm import CrmTables

SLOTS = [f"{kind}_{i}" for kind in ("email", "phone") for i in range(1, 5)]


def members_with_cards(t: CrmTables, memberships: DataFrame, cards: DataFrame) -> DataFrame:
    """Distinct members of existing campaigns, each with ``signed`` 1 or 0."""
    people = t.entities.select(F.col("id").alias("entity_id"))
    campaigns = t.campaigns.select(F.col("id").alias("campaign_id"))
    members = memberships.select("campaign_id", "entity_id").join(campaigns, "campaign_id", "left_semi")
    members = members.join(people, "entity_id", "left_semi").distinct()
    signers = cards.select("campaign_id", "entity_id").distinct().withColumn("signed", F.lit(1))
    return members.join(signers, ["campaign_id", "entity_id"], "left").fillna(0, ["signed"])


def campaign_support_summary(
    t: CrmTables, categories: Categories, as_of: _dt.date, on_bad_date: str = "raise"
) -> DataFrame:
    """Members, members with a card, their share and live exits of every campaign as of a date.

    Memberships without a date count from the start. People who left still count as members.
    """
    added = timestamp_to_date("created_at")
    memberships = t.memberships.where(added.isNull() | (added <= F.lit(as_of)))
    cards = card_dates(t, None, categories.authorization_card, on_bad_date).where(F.col("card_date") <= F.lit(as_of))
    members = members_with_cards(t, memberships, cards).groupBy("campaign_id").agg(
        F.count("*").alias("members"), F.sum("signed").alias("signed_members")
    )
    exits = active_tags(t, None, [categories.not_in_unit]).where(added <= F.lit(as_of))
    exits = exits.select("campaign_id", "taggable_id").distinct().groupBy("campaign_id").agg(F.count("taggable_id").alias("live_exits"))
    campaigns = t.campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    filled = campaigns.join(members, "campaign_id", "left").join(exits, "campaign_id", "left").fillna(
        0, ["members", "signed_members", "live_exits"]
    )
    share = F.when(F.col("members") > 0, F.col("signed_members") / F.col("members"))
    return filled.select("campaign_id", "campaign_name", "members", "signed_members", share.alias("signed_share"), "live_exits")


def signer_retention(t: CrmTables, categories: Categories, as_of: _dt.date, on_bad_date: str = "raise") -> DataFrame:
    """The estimated share of each campaign's card signers still in the unit after every number of weeks.

    Signers who have not left by ``as_of`` count as long as they were watched
    and no longer (the Kaplan-Meier estimate). An exit on the day of the first
    card or before it says nothing about how long support lasts. Signers are
    first counted by campaign and week, so the rest works on a few rows.
    """
    key, day = ["campaign_id", "entity_id"], F.lit(as_of)
    campaigns = t.campaigns.select(F.col("id").alias("campaign_id"))
    cards = card_dates(t, None, categories.authorization_card, on_bad_date).join(campaigns, "campaign_id", "left_semi")
    signers = cards.groupBy(*key).agg(F.min("card_date").alias("signed")).where(F.col("signed") <= day)
    exits = active_tags(t, None, [categories.not_in_unit]).select(
        "campaign_id", F.col("taggable_id").alias("entity_id"), timestamp_to_date("created_at").alias("exit")
    ).where(F.col("exit") <= day).distinct()
    left = F.min(F.when(F.col("exit") > F.col("signed"), F.col("exit")))
    watched = signers.join(exits, key, "left").groupBy(*key, "signed").agg(left.alias("left"))
    last_week = F.ceil(F.datediff(F.coalesce("left", day), "signed") / 7).cast("int")
    ended = watched.groupBy("campaign_id", last_week.alias("week")).agg(F.count("*").alias("ended"), F.count("left").alias("leavers"))
    weeks = ended.groupBy("campaign_id").agg(F.max("week").alias("last")).where("last > 0").select(
        "campaign_id", F.explode(F.sequence(F.lit(1), "last")).alias("week")
    )
    table = weeks.join(ended, ["campaign_id", "week"], "left").fillna(0, ["ended", "leavers"])
    by_week = Window.partitionBy("campaign_id").orderBy("week")
    table = table.withColumn("at_risk", F.sum("ended").over(by_week.rowsBetween(0, Window.unboundedFollowing)))
    retained = F.product(1 - F.col("leavers") / F.col("at_risk")).over(by_week.rowsBetween(Window.unboundedPreceding, 0))
    return table.select("campaign_id", "week", "at_risk", "leavers", retained.alias("retained_share"))


WORD = 60  # weeks whose bits one bigint holds


def _weeks_held(first: Column, weeks: int) -> list[Column]:
    """Bits of the Mondays on which a logbook row holds: made by then, and not yet deleted."""

    def until(at: Column, word: int) -> Column:
        bits = F.greatest(F.lit(0), F.least(F.lit(min(WORD, weeks - WORD * word)), at - WORD * word)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1

    begin, end = (F.ceil(F.datediff(timestamp_to_date(c), first) / 7) for c in ("created_at", "deleted_at"))
    end = F.coalesce(end, F.lit(weeks))
    return [until(end, i).bitwiseAND(F.bitwise_not(until(begin, i))) for i in range(max(1, -(-weeks // WORD)))]


def work_groups_over_time(
    t: CrmTables, categories: Categories, start_date: _dt.date, as_of: _dt.date | None = None
) -> DataFrame:
    """People of every department, shift and other work group on every Monday, and those of them still in the unit.

    A tag deleted later still counts for the weeks before. The weeks of a
    person in a group are bits of a few numbers, merged over their logbook rows;
    people with the same weeks are counted together before weeks become rows.
    """
    period = report_period(start_date, as_of)
    monday = period.start - _dt.timedelta(days=period.start.weekday())
    weeks = max(0, (period.end - monday).days // 7 + 1)
    held = _weeks_held(F.lit(monday), weeks)
    groups = [c for name, c in categories.roster_dimensions().items() if name != "not_in_unit"]
    tags = t.tags.select(F.col("id").alias("tag_id"), F.col("name").alias("tag_name"), "tag_category_id")
    log = t.logbook.select("campaign_id", "taggable_id", "tag_id", *(h.alias(f"w{i}") for i, h in enumerate(held)))

    def merged(category_ids: list[int], keys: list[str], name: str) -> DataFrame:
        rows = log.join(tags.where(F.col("tag_category_id").isin(category_ids)), "tag_id")
        return rows.groupBy(*keys).agg(*(F.bit_or(f"w{i}").alias(f"{name}{i}") for i in range(len(held))))

    person = ["campaign_id", "taggable_id"]
    there = merged(groups, [*person, "tag_id", "tag_name"], "there")
    gone = merged([categories.not_in_unit], person, "gone")
    words = []
    for i in range(len(held)):
        outside = F.coalesce(f"gone{i}", F.lit(0).cast("bigint"))
        inside = F.col(f"there{i}").bitwiseAND(F.bitwise_not(outside))
        words.append(F.struct(F.lit(i).alias("word"), F.col(f"there{i}").alias("there"), inside.alias("inside")))
    both = there.join(gone, person, "left").select("campaign_id", "tag_id", "tag_name", F.array(*words).alias("words"))
    alike = both.select("campaign_id", "tag_id", "tag_name", F.inline("words")).where("there <> 0")
    alike = alike.groupBy("campaign_id", "tag_id", "tag_name", "word", "there", "inside").agg(F.count("*").alias("n"))
    each = alike.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(WORD - 1))))
    each = each.where(F.getbit("there", F.col("bit")) == 1)
    week = F.date_add(F.lit(monday), 7 * (F.col("word") * WORD + F.col("bit"))).alias("week_start")
    return each.groupBy(week, "campaign_id", "tag_id", "tag_name").agg(
        F.sum("n").alias("people"), F.sum(F.col("n") * F.getbit("inside", F.col("bit"))).alias("in_unit")
    )


def support_by_work_group(t: CrmTables, categories: Categories, on_bad_date: str = "raise") -> DataFrame:
    """Members and signed share of every campaign by department, shift and the other work dimensions.

    Members without a tag of a dimension are one row with a NULL tag; a member
    with two tags of it counts in both.
    """
    dimensions = sorted(v for k, v in categories.roster_dimensions().items() if k != "not_in_unit")
    cards = card_dates(t, None, categories.authorization_card, on_bad_date).where("card_date is not null")
    members = members_with_cards(t, t.memberships, cards).withColumn(
        "tag_category_id", F.explode(F.array(*[F.lit(c).cast("bigint") for c in dimensions]))
    )
    tags = active_tags(t, None, dimensions).select(
        "campaign_id", F.col("taggable_id").alias("entity_id"), "tag_category_id", "tag_id", "tag_name"
    ).distinct()
    grouped = members.join(tags, ["campaign_id", "entity_id", "tag_category_id"], "left").groupBy(
        "campaign_id", "tag_category_id", "tag_id", "tag_name"
    ).agg(F.count("*").alias("members"), F.sum("signed").alias("signed_members"))
    return grouped.withColumn("signed_share", F.col("signed_members") / F.col("members"))


def contact_list_changes(
    t: CrmTables,
    earlier: DataFrame,
    scope: Scope,
    categories: Categories,
    excluded_level: int = 4,
    bad_status: str = "bad",
) -> DataFrame:
    """Memberships added to, removed from or changed on the contact list of ``scope`` since an earlier one.

    ``earlier`` has the contact list's columns. A pair of campaign and person
    has changed if any of its earlier rows has other contact slots.
    """
    keys = ["campaign_id", "entity_id"]
    now = contact_list_rows(
        t, scope, categories.do_not_contact, categories.not_in_unit, excluded_level=excluded_level, bad_status=bad_status
    ).groupBy(*keys).agg(F.min(F.struct("first_name", "last_name", F.struct(*SLOTS).alias("slots"))).alias("now"))
    slots = F.struct(*SLOTS)
    before = earlier.groupBy(*keys).agg(F.min(slots).alias("low"), F.max(slots).alias("high"))
    current = F.col("now.slots")
    change = (
        F.when(F.col("low").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(~current.eqNullSafe(F.col("low")) | ~current.eqNullSafe(F.col("high")), "changed")
    )
    return now.join(before, keys, "full").withColumn("change", change).where("change is not null").select(
        *keys, "change", "now.first_name", "now.last_name", *[f"now.slots.{s}" for s in SLOTS]
    )
