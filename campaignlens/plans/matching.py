"""Finding the same person: twice in the CRM, or on a list from outside it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.names import display_key, simplified_name
from campaignlens.operators.components import star_components
from campaignlens.plans.reports import name_key_rows
from campaignlens.sources.crm import CrmTables, table_path


def duplicate_people(t: CrmTables, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Person records that belong to one person, for staff to merge.

    Records match by external id, or by simplified name and an email address of
    any status; matches carry over from record to record. Each record is linked
    to the smallest record of every key it has, so a key costs one link per
    record however many share it. ``keep`` stores a DataFrame and returns it
    read back. Only people with several records are returned.
    """
    people = t.entities.select("id", "interact_id", simplified_name("first_name", "last_name").alias("name"))
    by_id = people.where(F.trim("interact_id") != "").select("id", F.struct(F.col("interact_id").alias("a"), F.lit("").alias("b")).alias("key"))
    address = F.lower(F.trim("email"))
    emails = t.emails.where(address.rlike("(?s).@.")).select(F.col("owner_id").alias("id"), address.alias("address"))
    by_email = people.where("name <> ''").join(emails, "id").select("id", F.struct(F.col("name").alias("a"), F.col("address").alias("b")).alias("key"))
    keys = keep(by_id.union(by_email).distinct())
    shared = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    links = keep(keys.join(shared, "key").where("id > b").select(F.col("id").alias("a"), "b").distinct())
    merged = star_components(links, keep)
    placed = people.select("id").join(merged, "id", "left").select("id", F.coalesce("component", "id").alias("person_id"))
    several = placed.groupBy("person_id").agg(F.count("*").alias("records")).where("records > 1")
    return placed.join(several, "person_id").select(F.col("id").alias("entity_id"), "person_id", "records")


# The tables that refer to people, with the column that does.
REFERENCES = {
    "campaigns_entities": ("entity_id", "memberships"),
    "taggable_logbook": ("taggable_id", "logbook_rows"),
    "emails": ("owner_id", "email_rows"),
    "phone_numbers": ("owner_id", "phone_rows"),
}


def merged_people(t: CrmTables, out: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Store the CRM tables below ``out`` with every person's records merged into one; one row per person.

    The record with the smallest id stays and takes what it lacks from the next
    ones. Rows of other tables that refer to a merged record then refer to the
    one that stays; nothing else in them changes. ``keep`` stores a DataFrame
    and returns it read back.
    """
    spark = t.spark
    moved = keep(duplicate_people(t, keep).where("entity_id <> person_id").select(F.col("entity_id").alias("merged_id"), "person_id"))
    columns = [c for c in t.entities.columns if c != "id"]
    placed = t.entities.join(moved, F.col("id") == F.col("merged_id"), "left").withColumn("person", F.coalesce("person_id", "id"))
    first = [F.min(F.when(F.col(c).isNotNull(), F.struct("id", c)))[c].alias(c) for c in columns]
    people = keep(placed.groupBy(F.col("person").alias("id")).agg(*first, F.count("*").alias("records")))
    people.select("id", *columns).write.parquet(table_path(out, "entities"))
    counted = people
    for name, (column, rows) in REFERENCES.items():
        table = t.table(name)
        owner = F.coalesce("person_id", column).alias(column)
        joined = table.join(moved, F.col(column) == F.col("merged_id"), "left")
        joined.select(*(owner if c == column else c for c in table.columns)).write.parquet(table_path(out, name))
        stored = spark.read.parquet(table_path(out, name))
        counted = counted.join(stored.groupBy(F.col(column).alias("id")).agg(F.count("*").alias(rows)), "id", "left")
    return counted.fillna(0, [rows for _, rows in REFERENCES.values()])


def _known_names(t: CrmTables) -> DataFrame:
    """The name index of every campaign, without people who lack an external id."""
    index = name_key_rows(t, None).where(F.col("interact_id").isNotNull())
    return index.join(t.campaigns.select(F.col("id").alias("campaign_id")), "campaign_id", "left_semi")


def outside_name_matches(t: CrmTables, names: DataFrame) -> DataFrame:
    """Each outside name (id, campaign_id, first_name, last_name) with its candidates in its campaign's name index.

    A single candidate is named; of several only the number is given. The index
    is counted per name before the join, so a common name stays one row.
    """
    known = _known_names(t).groupBy("campaign_id", "simplified_name").agg(
        F.count("*").alias("found"),
        F.min("interact_id").alias("only_id"),
        F.min(display_key(" | ", "name_key", "interact_id")).alias("only_key"),
    )
    rows = names.select(
        "id", "campaign_id", "first_name", "last_name", simplified_name("first_name", "last_name").alias("simplified_name")
    )
    one = F.col("found") == 1
    return rows.join(known, ["campaign_id", "simplified_name"], "left").select(
        "id", "campaign_id", "first_name", "last_name", "simplified_name",
        F.coalesce("found", F.lit(0).cast("bigint")).alias("candidates"),
        F.when(one, F.col("only_id")).alias("interact_id"),
        F.when(one, F.col("only_key")).alias("match_key"),
    )


def _without_a_letter(name: str) -> Column:
    """Hashes of a name and of all that is left of it when one letter is deleted."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)),
        lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))),
    )
    return F.array_distinct(F.concat(F.array(F.xxhash64(name)), shorter))


def _one_typo_apart(one: str, other: str) -> Column:
    """Whether a letter added, deleted or replaced, or two neighbours swapped, turn one name into the other."""
    a, b = F.col(one), F.col(other)
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(a) - 1)),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b,
    )
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def close_name_matches(t: CrmTables, names: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Outside names (id, campaign_id, first_name, last_name) that their campaign knows only with one typo.

    Names one typo apart leave the same letters when the right one is deleted
    from each, so they meet at that remainder instead of being compared in
    pairs; few different names share one. People with the same names are
    counted as one group, so a common name costs no more than a rare one.
    ``keep`` stores a DataFrame and returns it read back.
    """
    people = _known_names(t).groupBy("campaign_id", "interact_id").agg(F.sort_array(F.collect_set("simplified_name")).alias("names"))
    groups = keep(people.groupBy("campaign_id", "names").agg(F.count("*").alias("people"), F.min("interact_id").alias("only_id")))
    known = groups.select("campaign_id", F.explode("names").alias("known_name")).distinct()
    rows = names.select(
        "id", "campaign_id", "first_name", "last_name", simplified_name("first_name", "last_name").alias("simplified_name")
    ).where("simplified_name <> ''")
    same = known.withColumnRenamed("known_name", "simplified_name")
    unknown = keep(rows.join(same, ["campaign_id", "simplified_name"], "left_anti"))
    asked = unknown.select("campaign_id", "simplified_name").distinct()
    met = asked.withColumn("rest", F.explode(_without_a_letter("simplified_name"))).join(
        known.withColumn("rest", F.explode(_without_a_letter("known_name"))), ["campaign_id", "rest"]
    )
    pairs = met.select("campaign_id", "simplified_name", "known_name").distinct().where(_one_typo_apart("simplified_name", "known_name"))
    found = pairs.join(groups.withColumn("known_name", F.explode("names")), ["campaign_id", "known_name"])
    key = ["campaign_id", "simplified_name"]
    by_group = found.groupBy(*key, "names", "people", "only_id").agg(F.collect_set("known_name").alias("close"))
    answers = by_group.groupBy(*key).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("close")))).alias("close_names"),
        F.sum("people").alias("candidates"), F.min("only_id").alias("only_id"),
    )
    return unknown.join(answers, key).select(
        "id", "campaign_id", "first_name", "last_name", "simplified_name", "close_names", "candidates",
        F.when(F.col("candidates") == 1, F.col("only_id")).alias("interact_id"),
    )
