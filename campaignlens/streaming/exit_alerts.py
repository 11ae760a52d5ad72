"""Alerts on work groups that lose people fast, kept current while logbook rows arrive as a stream.

A group is everyone with one tag, such as a department or shift, in one
campaign. It is on alert on a day if at least ``min_people`` of its people,
and at least ``min_share`` of them, had an exit on that day or the six before.

Rows arrive in their final state, in any order and late. Each micro-batch
stores two parts under its number, so one that is replayed after a failure
replaces its own:

1. facts: who belongs to which group, and who left on which day;
2. alerts: for each group that the batch's facts touch, all its alerts,
   computed from the facts so far. An empty list withdraws earlier ones.

A group's newest list holds. Every `MERGE_EVERY` batches both parts are merged,
so reading them takes as long however old the stream is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from campaignlens.functions.dates import timestamp_to_date
from campaignlens.plans.storage import finished, mark_finished, write_partitioned
from campaignlens.sources.crm import CrmTables, declared_schema

GROUP = ["campaign_id", "tag_id"]
PERSON = ["campaign_id", "taggable_id"]
ALERT = "first_day DATE, last_day DATE, most_leavers BIGINT"
# A fact has a tag_id (the person is in that group) or an exit_day.
PARTS = {
    "facts": "campaign_id BIGINT, taggable_id BIGINT, tag_id BIGINT, exit_day DATE",
    "alerts": f"campaign_id BIGINT, tag_id BIGINT, alerts ARRAY<STRUCT<{ALERT.replace(' DATE', ': DATE').replace(' BIGINT', ': BIGINT')}>>",
}
WINDOW_DAYS = 7
MERGE_EVERY = 20
MERGED = "_merged"


def _last_merge(spark: SparkSession, out: str) -> int:
    return max(map(int, finished(spark, out, MERGED, f"{MERGED}/_ready")), default=-1)


def stored_part(spark: SparkSession, out: str, part: str) -> DataFrame:
    """All rows of a part with their ``batch_id``: the last merge and what came after it."""
    last, schema = _last_merge(spark, out), f"{PARTS[part]}, batch_id BIGINT"
    rows = spark.read.schema(schema).parquet(f"{out}/{part}").where(F.col("batch_id") > last)
    return rows.unionByName(spark.read.schema(schema).parquet(f"{out}/{MERGED}/{last}/{part}")) if last >= 0 else rows


def newest_alerts(log: DataFrame) -> DataFrame:
    """Each group's newest list of alerts."""
    return log.groupBy(*GROUP).agg(F.max_by("alerts", "batch_id").alias("alerts"))


def merge_parts(spark: SparkSession, out: str, batch_id: int) -> None:
    """Merge what all batches up to ``batch_id`` stored; an unfinished merge is never read."""
    merged = {
        "facts": stored_part(spark, out, "facts").drop("batch_id").distinct(),
        "alerts": newest_alerts(stored_part(spark, out, "alerts")),
    }
    for part, rows in merged.items():
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{out}/{MERGED}/{batch_id}/{part}")
    mark_finished(spark, out, [batch_id], MERGED, f"{MERGED}/_ready")


def touched_groups(facts: DataFrame, new: DataFrame) -> DataFrame:
    """Groups that new facts may change: those that gained a person, and those of people who left."""
    joined = new.where("tag_id is not null").select(*GROUP)
    leavers = new.where("exit_day is not null").select(*PERSON).distinct()
    return joined.union(facts.where("tag_id is not null").join(leavers, PERSON, "left_semi").select(*GROUP)).distinct()


def group_alerts(facts: DataFrame, groups: DataFrame, min_people: int, min_share: float) -> DataFrame:
    """Every group of ``groups`` with the list of its alerts: unbroken runs of days on alert.

    An exit counts until the person's next one or for seven days, so nobody
    counts twice on a day and days can be counted before they are shuffled.
    """
    people = facts.where("tag_id is not null").select(*PERSON, "tag_id").distinct().join(groups, GROUP, "left_semi")
    exits = facts.where("exit_day is not null").select(*PERSON, "exit_day").distinct()
    next_exit = F.lead("exit_day").over(Window.partitionBy(*PERSON).orderBy("exit_day"))
    last_day = F.least(F.date_add("exit_day", WINDOW_DAYS - 1), F.date_sub(next_exit, 1))
    exits = exits.withColumn("last_day", last_day)
    days = people.join(exits, PERSON).select(*GROUP, F.explode(F.sequence("exit_day", "last_day")).alias("day"))
    leavers = days.groupBy(*GROUP, "day").agg(F.count("*").alias("leavers")).where(F.col("leavers") >= min_people)
    sizes = people.groupBy(*GROUP).agg(F.count("*").alias("people"))
    on_alert = leavers.join(sizes, GROUP).where(F.col("leavers") / F.col("people") >= min_share)
    # Days in a row lie equally far from their number in the group.
    run = F.date_sub("day", F.row_number().over(Window.partitionBy(*GROUP).orderBy("day")))
    runs = on_alert.withColumn("run", run).groupBy(*GROUP, "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max("leavers").alias("most_leavers")
    )
    lists = runs.groupBy(*GROUP).agg(F.sort_array(F.collect_list(F.struct("first_day", "last_day", "most_leavers"))).alias("alerts"))
    return groups.join(lists, GROUP, "left").withColumn("alerts", F.coalesce("alerts", F.array()))


def start_exit_alerts(
    t: CrmTables,
    logbook_path: str,
    out: str,
    exit_category_id: int,
    group_category_ids: Sequence[int],
    min_people: int = 3,
    min_share: float = 0.02,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base_path: str | None = None,
) -> StreamingQuery:
    """Start the stream over a folder or file pattern of Parquet logbook files; started again, it goes on where it was.

    Give the folder above a logbook stored by campaign as ``base_path``, so that the campaign is read from folder names.
    """
    spark = t.spark
    category = F.col("tag_category_id")
    tags = t.tags.where(category.isin([exit_category_id, *group_category_ids])).select(F.col("id").alias("tag_id"), "tag_category_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("bigint").alias("batch_id")
        facts = batch.join(tags, "tag_id").select(
            *PERSON,
            F.when(category != exit_category_id, F.col("tag_id")).alias("tag_id"),
            F.when(category == exit_category_id, timestamp_to_date("created_at")).alias("exit_day"),
        ).distinct()
        write_partitioned(facts.select("*", number), f"{out}/facts", "batch_id")
        new = spark.read.schema(f"{PARTS['facts']}, batch_id BIGINT").parquet(f"{out}/facts").where(F.col("batch_id") == batch_id)
        known = stored_part(spark, out, "facts")
        alerts = group_alerts(known, touched_groups(known, new), min_people, min_share)
        write_partitioned(alerts.select("*", number), f"{out}/alerts", "batch_id")
        if batch_id - _last_merge(spark, out) >= MERGE_EVERY:
            merge_parts(spark, out, batch_id)

    reader = spark.readStream.schema(declared_schema("taggable_logbook"))
    for option, value in (("basePath", base_path), ("maxFilesPerTrigger", max_files_per_trigger)):
        if value:
            reader = reader.option(option, value)
    rows = reader.parquet(logbook_path).where("deleted_at is null").select(*PERSON, "tag_id", "created_at")
    writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{out}/_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_exit_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts as of the last batch, one row per group and run of days; none if no batch has run yet."""
    try:
        newest = newest_alerts(stored_part(spark, out, "alerts"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = spark.createDataFrame([], PARTS["alerts"])
    return newest.select(*GROUP, F.inline("alerts"))
