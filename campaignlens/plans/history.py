"""What happened to people before they left the unit."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.dates import timestamp_to_date
from campaignlens.operators.tags import active_tags
from campaignlens.sources.crm import CrmTables

HISTORY = ["campaign_id", "taggable_id"]
LONGEST_PATH = 3


def paths_to_exit(
    t: CrmTables, exit_category_id: int, step_category_ids: Sequence[int], keep: Callable[[DataFrame], DataFrame], min_leavers: int = 10
) -> DataFrame:
    """Sequences of up to three tags, each on a later day, that at least ``min_leavers`` people had before they left.

    ``stayers`` are the people who had the same sequence and have not left. A
    person counts per campaign. Only a sequence that is frequent itself can
    begin a longer frequent one, so each length is built from what was frequent before it,
    and for every person only the earliest day on which a sequence can be complete is carried on.
    ``keep`` stores a DataFrame and returns it read back.
    """
    day = timestamp_to_date("created_at")
    exits = active_tags(t, None, [exit_category_id]).groupBy(*HISTORY).agg(F.min(day).alias("exit"))
    steps = active_tags(t, None, list(step_category_ids)).select(*HISTORY, F.col("tag_id").alias("tag"), day.alias("day")).distinct()
    steps = keep(
        steps.join(exits, HISTORY, "left").where("exit is null or day < exit")
        .select(*HISTORY, "tag", "day", F.col("exit").isNotNull().cast("int").alias("left"))
    )
    found, tags = [], []
    reached = steps.withColumnRenamed("tag", "tag_1")
    for length in range(1, LONGEST_PATH + 1):
        tags.append(f"tag_{length}")
        ends = keep(reached.groupBy(*HISTORY, "left", *tags).agg(F.min("day").alias("end")))
        frequent = keep(
            ends.groupBy(*tags).agg(F.sum("left").alias("leavers"), F.sum(1 - F.col("left")).alias("stayers")).where(F.col("leavers") >= min_leavers)
        )
        found.append(frequent)
        later = steps.select(*HISTORY, F.col("tag").alias(f"tag_{length + 1}"), "day")
        reached = ends.join(frequent, tags, "left_semi").join(later, HISTORY).where("day > end")
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)
    return every.select(*tags, "leavers", "stayers", (F.col("leavers") / (F.col("leavers") + F.col("stayers"))).alias("leaver_share"))
