"""Name variants and their deduplication, for matching names across lists.

Each member yields up to four prioritized variants; the variants of one
external id (``interact_id``) are deduplicated per normalized key. All NULL
external ids form one group, as in SQL grouping. Both steps are aggregations
(with partial aggregation before the shuffle) rather than windows, so a
large group — such as every record without an external id — never has to
sit in one task's window buffer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.names import display_key, simplified_name

# (priority, first-name column, uses suffix): the four variants in priority order.
VARIANTS: tuple[tuple[int, str, bool], ...] = (
    (1, "first_name", False),
    (2, "nickname", False),
    (3, "first_name", True),
    (4, "nickname", True),
)


def name_variants(members: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """All prioritized name forms of member rows, without deduplication.

    A variant exists only when all of its parts are non-NULL (empty strings
    count). ``simplified_name`` concatenates the normalized parts and may be
    empty; ``name_key`` joins the raw parts with single spaces. Built in one
    pass with ``inline`` over an array of the variants, so the members are
    scanned once. ``keep`` lists extra member columns carried along.
    """
    extra = list(keep or [])
    variants = []
    for priority, given, with_suffix in VARIANTS:
        parts = [given, "last_name"] + (["suffix"] if with_suffix else [])
        present = F.lit(True)
        for p in parts:
            present = present & F.col(p).isNotNull()
        variants.append(
            F.when(
                present,
                F.struct(
                    F.lit(priority).alias("priority"),
                    simplified_name(*parts).alias("simplified_name"),
                    display_key(" ", *parts).alias("name_key"),
                ),
            )
        )
    exploded = members.select(
        *extra,
        "interact_id",
        "first_name",
        "last_name",
        "suffix",
        F.explode(F.filter(F.array(*variants), lambda v: v.isNotNull())).alias("v"),
    )
    return exploded.select(
        *extra,
        "interact_id",
        F.col("v.priority").alias("priority"),
        F.col("v.simplified_name").alias("simplified_name"),
        F.col("v.name_key").alias("name_key"),
        "first_name",
        "last_name",
        "suffix",
    )


def dedupe_by_priority(variants: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep the best variant per (external id, normalized key).

    Variants with an empty key are dropped. The best is the lowest priority,
    then the smallest ``name_key`` in binary order (then the smallest stored
    names, which settles full ties deterministically). ``min`` over a struct
    compares its fields in that order.
    """
    group = (keys or []) + ["interact_id", "simplified_name"]
    best = F.min(F.struct("priority", "name_key", "first_name", "last_name")).alias("best")
    return (
        variants.where(F.col("simplified_name") != F.lit(""))
        .groupBy(*group)
        .agg(best)
        .select(
            *group,
            F.col("best.priority").alias("priority"),
            F.col("best.name_key").alias("name_key"),
            F.col("best.first_name").alias("first_name"),
            F.col("best.last_name").alias("last_name"),
        )
    )


def count_per_partition(deduped: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Number of kept keys per external id (NULL ids counted as one id)."""
    return deduped.groupBy(*(keys or []), "interact_id").agg(
        F.count(F.lit(1)).alias("abid_count")
    )


def with_partition_count(deduped: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Put each external id's key count on its rows (NULL ids counted as one id).

    Rows with an id join their per-id counts on (keys, id). Rows without an
    id all share one count per ``keys`` group, as NULLs form one group in
    SQL; however many they are, they never meet in one join partition. Their
    counts are one row per ``keys`` group, a table no larger than the campaigns
    table where ``keys`` is the campaign, which Spark broadcasts by its size. With no keys the count is one number, a scalar
    subquery.
    """
    k = list(keys or [])
    has_id = F.col("interact_id").isNotNull()
    with_id = deduped.where(has_id)
    no_id = deduped.where(~has_id)
    counted = with_id.join(count_per_partition(with_id, k), [*k, "interact_id"])
    if k:
        null_counts = no_id.groupBy(*k).agg(F.count(F.lit(1)).alias("abid_count"))
        counted_no_id = no_id.join(null_counts, k)
    else:
        counted_no_id = no_id.withColumn("abid_count", no_id.select(F.count(F.lit(1))).scalar())
    cols = [*deduped.columns, "abid_count"]
    return counted.select(*cols).unionByName(counted_no_id.select(*cols))
