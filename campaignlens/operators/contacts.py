"""Contact details: usable values per person, ranked by recency, pivoted to slots.

The plan is aggregate (owner, value) → rank per owner → keep the top ranks →
pivot per owner. The rank filter right after ``row_number`` lets Spark insert
a partial ``WindowGroupLimit`` before the shuffle by owner, so an owner with
a huge number of rows ships at most ``slots`` rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.operators.members import contacts_of_members


def usable(contacts: DataFrame, bad_status: str = "bad") -> DataFrame:
    """Rows whose status is known and not exactly ``bad_status`` (NULL drops)."""
    return contacts.where(F.col("status") != F.lit(bad_status))


def distinct_contacts(
    contacts: DataFrame, value_col: str, bad_status: str = "bad", out_col: str | None = None
) -> DataFrame:
    """One row per (owner, value) among usable rows, with when it was last seen.

    A NULL value is one value; values differing in case or spaces are
    distinct. The status filter runs first, so a value with one bad and one
    good record survives, dated by the good one.
    """
    return (
        usable(contacts, bad_status)
        .groupBy("owner_id", F.col(value_col).alias(out_col or value_col))
        .agg(F.max("created_at").alias("last_seen"))
    )


def rank_by_recency(distinct: DataFrame, value_col: str) -> DataFrame:
    """Number each owner's values 1, 2, ... newest first.

    Values seen only with NULL times rank first; ties break by value
    ascending in binary order with a NULL value last.
    """
    w = Window.partitionBy("owner_id").orderBy(
        F.desc_nulls_first("last_seen"), F.asc_nulls_last(value_col)
    )
    return distinct.withColumn("rn", F.row_number().over(w).cast("bigint"))


def top_n_per_owner(ranked: DataFrame, n: int = 4) -> DataFrame:
    """Keep ranks 1 to ``n`` of each owner."""
    return ranked.where(F.col("rn") <= F.lit(n))


def contact_slots(
    contacts: DataFrame,
    members: DataFrame,
    value_col: str,
    prefix: str,
    slots: int = 4,
    bad_status: str = "bad",
) -> DataFrame:
    """Pivot each member's newest usable values into ``prefix_1 .. prefix_<slots>``.

    ``members`` has ``entity_id``. The semi join with members runs before
    the aggregation, so only members' rows are grouped. One row per owner
    with at least one usable value; a missing or NULL value leaves its slot
    NULL.
    """
    if slots < 1:
        raise ValueError("slots must be at least 1")
    scoped = contacts_of_members(contacts, members)
    ranked = top_n_per_owner(rank_by_recency(distinct_contacts(scoped, value_col, bad_status), value_col), slots)
    pivots = [
        F.max(F.when(F.col("rn") == F.lit(i), F.col(value_col))).alias(f"{prefix}_{i}")
        for i in range(1, slots + 1)
    ]
    return ranked.groupBy(F.col("owner_id").alias("entity_id")).agg(*pivots)
