"""Campaign membership: members of campaigns, their contacts, suppression.

Joins here are on the person id. Memberships are a many-to-many bridge, so a
person in two campaigns (or with a repeated membership row) appears once per
row; nothing is deduplicated unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.scope import Scope, in_scope
from campaignlens.sources.crm import CrmTables

MEMBER_COLUMNS = [
    "entity_id", "interact_id", "first_name", "middle_name", "last_name", "nickname",
    "suffix", "created_at", "latest_assessment_level",
]


def member_rows(t: CrmTables, scope: Scope) -> DataFrame:
    """Membership rows in scope joined to their person; keeps ``campaign_id``.

    Memberships of hard-deleted people (no ``entities`` row) are dropped.
    The campaign filter is applied to the bridge before the join, so it
    reaches the Parquet scan.
    """
    m = t.memberships.where(in_scope("campaign_id", scope))
    e = t.entities.select(
        F.col("id").alias("entity_id"), "interact_id", "first_name", "middle_name",
        "last_name", "nickname", "suffix",
    )
    return m.join(e, "entity_id").select(
        "campaign_id", *[c for c in MEMBER_COLUMNS]
    )


def campaign_members(t: CrmTables, campaign_id: int) -> DataFrame:
    """People who are members of one campaign, with their membership fields."""
    return member_rows(t, campaign_id).select(*MEMBER_COLUMNS)


def multi_campaign_members(t: CrmTables, campaign_ids: Scope) -> DataFrame:
    """Members of listed campaigns with the campaign's name; one row per membership.

    ``campaigns`` is a small dimension, so the optimizer broadcasts it by size.
    """
    c = t.campaigns.select(F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name"))
    return member_rows(t, campaign_ids).join(c, "campaign_id").select(
        "entity_id", "interact_id", "first_name", "middle_name", "last_name", "nickname",
        "latest_assessment_level", "campaign_name", "campaign_id",
    )


def member_ids(t: CrmTables, campaign_ids: Scope) -> DataFrame:
    """Distinct person ids with a membership in scope and an ``entities`` row."""
    m = t.memberships.where(in_scope("campaign_id", campaign_ids)).select("entity_id")
    e = t.entities.select(F.col("id").alias("entity_id"))
    return m.join(e, "entity_id", "left_semi").distinct()


def contacts_of_members(contacts: DataFrame, members: DataFrame) -> DataFrame:
    """Contact rows whose ``owner_id`` is a member; each row once (a semi join).

    The member ids are deduplicated first (partially, before the shuffle), so
    a person with many memberships is one row on the build side of the join.
    """
    ids = members.select(F.col("entity_id").alias("owner_id")).distinct()
    return contacts.join(ids, "owner_id", "left_semi").select(*contacts.columns)


def suppressing_tags(
    t: CrmTables, campaign_ids: Scope, category_ids: list[int]
) -> DataFrame:
    """People with a live tag of the given categories and a non-NULL name in scope.

    One row per person: a person tagged many times costs one row per map
    task before the shuffle, and one row on the build side of the anti join.
    """
    tags = t.tags.where(F.col("tag_category_id").isin(category_ids) & F.col("name").isNotNull())
    return (
        t.logbook.where(in_scope("campaign_id", campaign_ids) & F.col("deleted_at").isNull())
        .join(tags.select(F.col("id").alias("tag_id")), "tag_id", "left_semi")
        .select(F.col("taggable_id").alias("entity_id"))
        .distinct()
    )


def suppress_tagged(members: DataFrame, suppressors: DataFrame) -> DataFrame:
    """Drop every row of a person who appears in ``suppressors`` (an anti join).

    The anti join keeps the left side's partitioning by person.
    """
    return members.join(suppressors.select("entity_id"), "entity_id", "left_anti")
