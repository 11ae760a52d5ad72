"""Weekly attrition kept current while logbook rows arrive as a stream.

Logbook rows arrive in their final state (``deleted_at`` included), in any
order and late. Each micro-batch:

1. keeps only live rows of the campaign whose tag is a card or exit tag
   (a stream-static join with ``tags``);
2. turns them into facts: card rows meet their person (``entities``) and
   a narrow lookup of the notes staged once at start (dates already read,
   no text), becoming dated card facts; exit rows become exit facts with
   their week;
3. writes the facts under ``_facts/<kind>/batch_id=<id>`` with dynamic
   partition overwrite, so replaying a batch after a failure replaces its own
   facts instead of duplicating them;
4. recomputes the series from all facts (first card per person, exits per
   week and class, calendar with zeros) and overwrites ``series``.

Every `MERGE_EVERY` batches, all facts are merged to one first card per person
and one row per exit date. Step 4 reads the last merge and the batches since,
so a trigger costs the same however long the stream has run. Because the series is
recomputed, a late card moves earlier exits between the two columns. The
stream's checkpoint lives in ``_checkpoint``; a restarted query resumes after
the last committed batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from campaignlens.functions.dates import parse_note_date, report_period, timestamp_to_date, week_start
from campaignlens.operators.tags import first_card_date
from campaignlens.operators.timeline import campaign_week_spine
from campaignlens.plans.reports import ATTRITION_COLUMNS, attrition_from_facts, scope_ids
from campaignlens.plans.storage import finished, mark_finished
from campaignlens.sources.crm import CrmTables, declared_schema

CARD_FACTS = "_facts/cards"
EXIT_FACTS = "_facts/exits"
SERIES = "series"
CHECKPOINT = "_checkpoint"
NOTES_LOOKUP = "_notes"
NOTES_LOOKUP_SCHEMA = "id BIGINT, note_id BIGINT, note_date DATE, unreadable BOOLEAN"

MERGED_FACTS = "_facts/merged"
MERGE_EVERY = 20

CARD_FACT_SCHEMA = "campaign_id BIGINT, entity_id BIGINT, interact_id STRING, card_date DATE, batch_id BIGINT"
EXIT_FACT_SCHEMA = (
    "campaign_id BIGINT, logbook_id BIGINT, taggable_id BIGINT, exit_date DATE, "
    "week_start DATE, batch_id BIGINT"
)


def _write_facts(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _last_merge(t: CrmTables, out: str) -> int:
    """The last batch whose facts are in a finished merge; -1 before the first."""
    return max(map(int, finished(t.spark, out, MERGED_FACTS, f"{MERGED_FACTS}/_ready")), default=-1)


def stored_facts(t: CrmTables, out: str) -> tuple[DataFrame, DataFrame]:
    """Card and exit facts of all batches: the last merge and what came after it."""
    last, found = _last_merge(t, out), []
    for kind, schema in ((CARD_FACTS, CARD_FACT_SCHEMA), (EXIT_FACTS, EXIT_FACT_SCHEMA)):
        facts = t.spark.read.schema(schema).parquet(f"{out}/{kind}").where(F.col("batch_id") > last)
        if last >= 0:
            merged = t.spark.read.schema(schema).parquet(f"{out}/{MERGED_FACTS}/{last}/{kind.rpartition('/')[2]}")
            facts = facts.unionByName(merged)
        found.append(facts)
    return found[0], found[1]


def merge_facts(t: CrmTables, out: str, batch_id: int) -> None:
    """Merge the facts of all batches up to ``batch_id``; unfinished merges are never read."""
    cards, exits = stored_facts(t, out)
    last = F.lit(batch_id).cast("bigint").alias("batch_id")
    cards = cards.groupBy("campaign_id", "entity_id", "interact_id").agg(F.min("card_date").alias("card_date"))
    exits = exits.groupBy("campaign_id", "taggable_id", "exit_date", "week_start").agg(F.min("logbook_id").alias("logbook_id"))
    cards.select("*", last).write.mode("overwrite").parquet(f"{out}/{MERGED_FACTS}/{batch_id}/cards")
    exits.select("*", last).write.mode("overwrite").parquet(f"{out}/{MERGED_FACTS}/{batch_id}/exits")
    mark_finished(t.spark, out, [batch_id], MERGED_FACTS, f"{MERGED_FACTS}/_ready")


def series_from_facts(
    t: CrmTables, out: str, campaign_id: int, start_date, as_of
) -> DataFrame:
    """The weekly series of one campaign computed from the stored facts."""
    cards, exits = stored_facts(t, out)
    period = report_period(start_date, as_of)
    rows = attrition_from_facts(
        exits.where(period.in_calendar("week_start")), first_card_date(cards, by_campaign=True),
        scope_ids(t, campaign_id), period.start, period.end,
    )
    return rows.select(*ATTRITION_COLUMNS)


def note_dates_lookup(t: CrmTables, out: str, on_bad_date: str = "raise") -> DataFrame:
    """The notes as narrow rows (logbook id, note id, date, unreadable), staged once.

    Micro-batches join this instead of the notes table, so no batch reads
    note text. With ``on_bad_date='null'`` only notes that read as a date are
    kept (a card whose notes have no date counts as no card either way), so
    free-text notes never reach a batch; with 'raise' unreadable notes stay so
    that one on a card row fails the stream. The lookup is written under
    ``_notes/<on_bad_date>`` on first use and reused after a restart; the
    notes table is static while the stream runs.
    """
    spark = t.spark
    path = f"{out}/{NOTES_LOOKUP}/{on_bad_date}"
    key = f"{NOTES_LOOKUP}-{on_bad_date}"
    if not finished(spark, out, key, f"{NOTES_LOOKUP}/_ready"):
        parsed = parse_note_date("text")
        lookup = t.notes.select(
            F.col("owner_id").alias("id"),
            F.col("id").alias("note_id"),
            parsed.alias("note_date"),
            (F.col("text").isNotNull() & parsed.isNull()).alias("unreadable"),
        )
        if on_bad_date == "null":
            lookup = lookup.where(F.col("note_date").isNotNull())
        lookup.write.mode("overwrite").parquet(f"{path}/rows")
        mark_finished(spark, out, [key], key, f"{NOTES_LOOKUP}/_ready")
    return spark.read.schema(NOTES_LOOKUP_SCHEMA).parquet(f"{path}/rows")


def _card_date(on_bad_date: str):
    """The card date of a looked-up note; an unreadable one fails unless ``on_bad_date`` is 'null'."""
    if on_bad_date not in ("raise", "null"):
        raise ValueError(f"on_bad_date must be 'raise' or 'null', got {on_bad_date!r}")
    if on_bad_date == "null":
        return F.col("note_date")
    message = F.concat_ws(
        "", F.lit("unreadable date in note "), F.col("note_id").cast("string"),
        F.lit(" on logbook row "), F.col("id").cast("string"), F.lit(" tag_id="), F.col("tag_id").cast("string"),
    )
    return F.when(F.col("unreadable"), F.raise_error(message)).otherwise(F.col("note_date"))


def attrition_batch_writer(
    t: CrmTables,
    out: str,
    campaign_id: int,
    card_category_id: int,
    exit_category_id: int,
    start_date,
    as_of,
    on_bad_date: str,
):
    """The ``foreachBatch`` function of the stream (see the module docstring)."""
    _card_date(on_bad_date)
    notes = note_dates_lookup(t, out, on_bad_date)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("id", "taggable_id", "campaign_id", "tag_id", "created_at").persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            tags = t.tags.select(F.col("id").alias("tag_id"), "tag_category_id")
            tagged = rows.join(tags, "tag_id")
            card_rows = tagged.where(F.col("tag_category_id") == F.lit(card_category_id))
            people = t.entities.select(F.col("id").alias("taggable_id"), "interact_id")
            # Once stored, the card rows have a known size, by which Spark
            # chooses between sending them to every task and shuffling.
            card_rows = card_rows.persist(StorageLevel.MEMORY_AND_DISK)
            card_rows.count()
            cards = (
                card_rows.join(people, "taggable_id")
                .join(notes, "id")
                .select(
                    "campaign_id",
                    F.col("taggable_id").alias("entity_id"),
                    "interact_id",
                    _card_date(on_bad_date).alias("card_date"),
                )
            )
            exits = tagged.where(F.col("tag_category_id") == F.lit(exit_category_id)).select(
                "campaign_id",
                F.col("id").alias("logbook_id"),
                "taggable_id",
                timestamp_to_date("created_at").alias("exit_date"),
                week_start("created_at").alias("week_start"),
            )
            _write_facts(cards, f"{out}/{CARD_FACTS}", batch_id)
            _write_facts(exits, f"{out}/{EXIT_FACTS}", batch_id)
            card_rows.unpersist()
        finally:
            rows.unpersist()
        if batch_id - _last_merge(t, out) >= MERGE_EVERY:
            merge_facts(t, out, batch_id)
        series = series_from_facts(t, out, campaign_id, start_date, as_of)
        series.write.mode("overwrite").parquet(f"{out}/{SERIES}")

    return process


def start_attrition_stream(
    t: CrmTables,
    logbook_path: str,
    out: str,
    campaign_id: int,
    card_category_id: int,
    exit_category_id: int,
    start_date="2024-08-15",
    as_of=None,
    on_bad_date: str = "raise",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    base_path: str | None = None,
):
    """Start the streaming query; returns the ``StreamingQuery``.

    ``logbook_path`` is a folder (or file pattern) of Parquet logbook files
    in the declared schema. When the logbook is stored partitioned by
    campaign (``campaign_id=<id>`` folders), give the folder above it as
    ``base_path`` so the campaign is read from the folder names; the campaign
    filter then skips other campaigns' folders. Rows outside the campaign and
    soft-deleted rows are dropped before the batch function sees them.
    """
    spark = t.spark
    reader = spark.readStream.schema(declared_schema("taggable_logbook"))
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(logbook_path).where(
        (F.col("campaign_id") == F.lit(campaign_id)) & F.col("deleted_at").isNull()
    )
    writer = stream.writeStream.foreachBatch(
        attrition_batch_writer(
            t, out, campaign_id, card_category_id, exit_category_id, start_date, as_of, on_bad_date
        )
    ).option("checkpointLocation", f"{out}/{CHECKPOINT}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_attrition_stream(
    t: CrmTables,
    logbook_path: str,
    out: str,
    campaign_id: int,
    card_category_id: int,
    exit_category_id: int,
    start_date="2024-08-15",
    as_of=None,
    on_bad_date: str = "raise",
    max_files_per_trigger: int | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Process every logbook row available now, then return the stored series."""
    query = start_attrition_stream(
        t, logbook_path, out, campaign_id, card_category_id, exit_category_id,
        start_date, as_of, on_bad_date, max_files_per_trigger, available_now=True, base_path=base_path,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_series(t, out, campaign_id, start_date, as_of)


def read_series(t: CrmTables, out: str, campaign_id: int, start_date="2024-08-15", as_of=None) -> DataFrame:
    """The stored series, or the all-zero calendar when no batch has run yet."""
    spark = t.spark
    try:
        return spark.read.parquet(f"{out}/{SERIES}").orderBy("week_start")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        period = report_period(start_date, as_of)
        ids = spark.range(1).select(F.lit(campaign_id).cast("bigint").alias("campaign_id"))
        zero = F.lit(0).cast("bigint")
        return campaign_week_spine(ids, period.start, period.end).select(
            "week_start", zero.alias("signed_then_removed"), zero.alias("removed_without_card")
        )
