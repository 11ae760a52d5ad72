"""Tags on people: live logbook rows, tag dimensions, card and hire dates.

The logbook is the largest table. Every operator filters it (campaign scope,
``deleted_at IS NULL``) before any join so the predicates reach the Parquet
scan, joins ``tags`` (a small dimension the optimizer broadcasts by size),
and joins the notes last, after every scoping join.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.dates import note_to_date, parse_note_date, timestamp_to_date
from campaignlens.operators.scope import Scope, in_scope
from campaignlens.sources.crm import CrmTables


def live_rows(logbook: DataFrame) -> DataFrame:
    """Logbook rows that are not soft-deleted (any non-NULL ``deleted_at`` drops)."""
    return logbook.where(F.col("deleted_at").isNull())


def active_tags(
    t: CrmTables, campaign_ids: Scope, category_ids: list[int] | None
) -> DataFrame:
    """Live logbook rows in scope whose tag exists and has a listed category.

    Rows whose tag is missing from ``tags`` are dropped; ``tag_name`` may be NULL.
    """
    tags = t.tags
    if category_ids is not None:
        tags = tags.where(F.col("tag_category_id").isin(list(category_ids)))
    tags = tags.select(
        F.col("id").alias("tag_id"), F.col("name").alias("tag_name"), "tag_category_id"
    )
    rows = live_rows(t.logbook).where(in_scope("campaign_id", campaign_ids))
    return rows.join(tags, "tag_id").select(
        F.col("id").alias("logbook_id"), "taggable_id", "campaign_id", "tag_id", "tag_name",
        "tag_category_id", "created_at", "updated_at", "created_by",
    )


def joinable_notes(t: CrmTables, on_bad_date: str = "raise") -> DataFrame:
    """Notes ready to join to logbook rows: ``note_id``, ``logbook_id`` and the note.

    With ``on_bad_date='null'`` the note is read as a date (``note_date``)
    before the join, so the shuffle carries a date per note rather than its
    text, which can run to thousands of characters. With 'raise' the
    ``text`` is kept: whether an unreadable note fails the job depends on the
    logbook row it meets, known only after the join. Read the joined rows
    with ``joined_note_date``.
    """
    notes = t.notes.select(F.col("id").alias("note_id"), F.col("owner_id").alias("logbook_id"), "text")
    if on_bad_date == "null":
        return notes.select("note_id", "logbook_id", parse_note_date("text").alias("note_date"))
    return notes


def joined_note_date(on_bad_date: str = "raise", context: list[str] | None = None) -> Column:
    """The date of a note joined from ``joinable_notes`` with the same ``on_bad_date``."""
    if on_bad_date == "null":
        return F.col("note_date")
    return note_to_date("text", on_bad_date, context=context)


def card_dates(
    t: CrmTables, scope: Scope, card_category_id: int, on_bad_date: str = "raise"
) -> DataFrame:
    """Each note on a live card tag in scope, read as the card signing date.

    Scope joins run first (logbook, tags, the person in ``entities``); the
    notes are joined last on ``owner_id = logbook id``. The date expression
    carries the logbook row's ``tag_id`` in its error message, which keeps it
    above the notes join: notes on other tags can never fail the job.
    Keeps ``campaign_id``.
    """
    cards = active_tags(t, scope, [card_category_id])
    people = t.entities.select(F.col("id").alias("taggable_id"), "interact_id")
    scoped = cards.join(people, "taggable_id").select(
        "logbook_id", "taggable_id", "campaign_id", "tag_id", "interact_id"
    )
    return scoped.join(joinable_notes(t, on_bad_date), "logbook_id").select(
        "note_id",
        "logbook_id",
        F.col("taggable_id").alias("entity_id"),
        "interact_id",
        "campaign_id",
        joined_note_date(on_bad_date, context=["logbook_id", "tag_id"]).alias("card_date"),
    )


def first_card_date(cards: DataFrame, by_campaign: bool = False) -> DataFrame:
    """Earliest card date per person (dates compared as dates, NULLs ignored).

    Columns ``abid`` (the person's ``interact_id``), ``id``, ``card_signing_date``.
    A partial aggregate runs before the shuffle, so a person with many cards
    costs one row per map task.
    """
    keys = (["campaign_id"] if by_campaign else []) + ["entity_id", "interact_id"]
    out = cards.groupBy(*keys).agg(F.min("card_date").alias("card_signing_date"))
    return out.select(
        *(["campaign_id"] if by_campaign else []),
        F.col("interact_id").alias("abid"),
        F.col("entity_id").alias("id"),
        "card_signing_date",
    )


def latest_card_date(cards: DataFrame, by_campaign: bool = False) -> DataFrame:
    """Latest card date per person: ``person_id``, ``latest_card_date``."""
    keys = (["campaign_id"] if by_campaign else []) + ["entity_id"]
    out = cards.groupBy(*keys).agg(F.max("card_date").alias("latest_card_date"))
    return out.select(
        *(["campaign_id"] if by_campaign else []),
        F.col("entity_id").alias("person_id"),
        "latest_card_date",
    )


def tagged_people(t: CrmTables, scope: Scope, category_id: int) -> DataFrame:
    """People with a live tag of one category in scope, with tag name and date.

    No membership is needed; the person must exist in ``entities``.
    """
    rows = active_tags(t, scope, [category_id])
    people = t.entities.select(
        F.col("id").alias("taggable_id"), "interact_id", "first_name", "last_name"
    )
    return rows.join(people, "taggable_id").select(
        "logbook_id",
        F.col("taggable_id").alias("id"),
        "interact_id",
        "first_name",
        "last_name",
        "tag_name",
        timestamp_to_date("created_at").alias("tag_date"),
        "campaign_id",
    )


def reported_hire_dates(
    t: CrmTables, members: DataFrame, hire_date_tag_id: int, on_bad_date: str = "raise"
) -> DataFrame:
    """Members' live uses of the hire-date tag in any campaign, with note dates.

    ``members`` holds one row per membership (``campaign_id``, ``entity_id``
    and person columns). Each membership row meets every live logbook row of
    that person carrying the tag, whatever the logbook row's campaign, and
    each such row is paired with each of its notes or once with a NULL note.
    The tag must still exist in ``tags``.
    """
    tag = t.tags.where(F.col("id") == F.lit(hire_date_tag_id)).select(F.col("id").alias("tag_id"))
    uses = (
        live_rows(t.logbook)
        .where(F.col("tag_id") == F.lit(hire_date_tag_id))
        .join(tag, "tag_id", "left_semi")
        .select(F.col("id").alias("logbook_id"), F.col("taggable_id").alias("entity_id"), "tag_id")
    )
    scoped = members.join(uses, "entity_id")
    notes = joinable_notes(t, on_bad_date).drop("note_id")
    return scoped.join(notes, "logbook_id", "left").select(
        "campaign_id",
        F.col("entity_id").alias("id"),
        "interact_id",
        "first_name",
        "last_name",
        "logbook_id",
        joined_note_date(on_bad_date, context=["logbook_id", "tag_id"]).alias("hire_date"),
    )


def pivot_tag_flags(
    t: CrmTables, campaign_ids: Scope, columns: Mapping[str, int]
) -> DataFrame:
    """Per person, the greatest live tag name of each category across the scope.

    ``columns`` maps an output column to a category id. One conditional
    aggregate per column, so one scan and one shuffle whatever the number of
    categories; names compare in binary order and NULL names are ignored.
    """
    rows = active_tags(t, campaign_ids, list(columns.values()))
    aggs = [
        F.max(F.when(F.col("tag_category_id") == F.lit(cat), F.col("tag_name"))).alias(name)
        for name, cat in columns.items()
    ]
    return rows.groupBy(F.col("taggable_id").alias("entity_id")).agg(*aggs)


@dataclass(frozen=True)
class Dimension:
    """A tag category used as a column: its id and extra logbook columns to keep.

    ``extra`` maps a logbook column to its output name. With ``dates_only``
    those columns are kept as calendar dates, so a person's rows that differ
    only in the time of day count as one value.
    """

    category_id: int
    extra: Mapping[str, str] = field(default_factory=dict)
    dates_only: bool = False


# Rows are repeated in blocks of at most this many copies, so repeating a
# value carried by a great many rows never builds one array of that size.
REPEAT_BLOCK = 4096


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row ``count`` times (a NULL or non-positive count gives it once).

    Two generators: one row per block of ``REPEAT_BLOCK`` copies, then one
    row per copy in the block; neither array grows past the block size or
    ``count / REPEAT_BLOCK``. ``count_col`` is dropped.
    """
    n = F.greatest(F.coalesce(F.col(count_col).cast("bigint"), F.lit(1)), F.lit(1))
    block = F.lit(REPEAT_BLOCK).cast("bigint")
    out = df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / block))))
    in_block = F.least(block, n - F.col("_block") * block)
    out = out.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), in_block)))
    return out.drop("_block", "_copy", count_col)


def dimension_values(
    t: CrmTables, scope: Scope, dimensions: Mapping[str, Dimension]
) -> DataFrame:
    """Each person's values of several tag dimensions, from one logbook scan.

    ``dimensions`` maps an output column to a ``Dimension``. Returns one row
    per (campaign, person) with a live tag of any listed category, and per
    dimension an array of structs ``(value, extra columns..., n)``: one per
    distinct value (tag name, may be NULL, with its extra columns) and ``n``
    the number of live logbook rows carrying it. Repeats are counted by an
    aggregate that combines before the shuffle, so a person with a great many
    rows ships and holds one entry per distinct value, not one per row.
    """
    rows = active_tags(t, scope, sorted({d.category_id for d in dimensions.values()}))
    extras: dict[str, Column] = {}
    for dim in dimensions.values():
        is_dim = F.col("tag_category_id") == F.lit(dim.category_id)
        for source, alias in dim.extra.items():
            if alias in extras:
                raise ValueError(f"extra column {alias!r} is named by two dimensions")
            value = timestamp_to_date(source) if dim.dates_only else F.col(source)
            extras[alias] = F.when(is_dim, value)
    counted = rows.groupBy(
        "campaign_id",
        F.col("taggable_id").alias("entity_id"),
        "tag_category_id",
        F.col("tag_name").alias("value"),
        *[c.alias(a) for a, c in extras.items()],
    ).agg(F.count(F.lit(1)).alias("n"))
    aggs = []
    for name, dim in dimensions.items():
        fields = ["value", *dim.extra.values(), "n"]
        aggs.append(
            F.collect_list(
                F.when(F.col("tag_category_id") == F.lit(dim.category_id), F.struct(*fields))
            ).alias(name)
        )
    return counted.groupBy("campaign_id", "entity_id").agg(*aggs)


def attach_tag_dimensions(
    members: DataFrame, values: DataFrame, dimensions: Mapping[str, Dimension]
) -> DataFrame:
    """Widen member rows by tag dimensions, keeping every combination of values.

    ``values`` is the output of ``dimension_values`` for the same
    ``dimensions``. A member row gets one row per combination of one logbook
    row per dimension, or a NULL for a dimension without rows: the rows a
    chain of left outer joins on (campaign, person) would give, tags logged
    twice repeating rows. Here it is one left join on (campaign, person), one
    ``explode_outer`` per dimension over its distinct values, and one repeat
    of each combination by the product of the values' row counts, so the
    combinations are made inside the task that holds the person and the
    logbook is shuffled only after it is counted down.
    """
    out = members.join(values, ["campaign_id", "entity_id"], "left")
    copies = F.lit(1).cast("bigint")
    for name, dim in dimensions.items():
        one = f"_{name}"
        out = out.withColumn(one, F.explode_outer(name)).drop(name)
        out = out.withColumn(name, F.col(f"{one}.value"))
        for alias in dim.extra.values():
            out = out.withColumn(alias, F.col(f"{one}.{alias}"))
        out = out.withColumn(f"_n_{name}", F.coalesce(F.col(f"{one}.n"), F.lit(1).cast("bigint")))
        copies = copies * F.col(f"_n_{name}")
        out = out.drop(one)
    out = out.withColumn("_copies", copies).drop(*[f"_n_{name}" for name in dimensions])
    return repeat_rows(out, "_copies")
