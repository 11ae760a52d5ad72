"""Jobs over a folder of corpus tables; each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.filter_audit import audit_filters
from campaignlens.llm.near_duplicates import near_duplicates
from campaignlens.llm.packing import pack_documents
from campaignlens.llm.quality_model import RuleModel, fit_quality_model, text_statistics
from campaignlens.llm.quality_rules import BASE_POLICY, CORPUS_POLICY, rejected, rule_ledger
from campaignlens.llm.segmentation import segment_documents
from campaignlens.llm.templates import extract_main_text
from campaignlens.llm.toxicity import fit_toxicity_model
from campaignlens.llm.training_order import write_training_order
from campaignlens.llm.warc import read_archives, verified_digest, write_pages
from campaignlens.plans.storage import new_output_dir


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary(name: str) -> str:
    """The text of a tokenizer file."""
    with open(tokenizer_path(name), encoding="utf-8") as f:
        return f.read()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, the base rules' verdict and the corpus policy's for every document."""
    bits = F.col("failures")
    base = rejected(bits, BASE_POLICY)
    return rule_ledger(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "failures",
        base.alias("base_failed"), (~base & ~rejected(bits, CORPUS_POLICY)).alias("kept"),
    )


def held_out(doc_id: str = "doc_id"):
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def trained_quality_model(spark: SparkSession, folder: str) -> RuleModel:
    """The quality model fitted on the labels outside the held-out fifth."""
    return fit_quality_model(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score between 0 and 1 for every document."""
    stats = table(spark, folder, "documents").select("doc_id", text_statistics(F.col("text")).alias("s"))
    scored = stats.select("doc_id", trained_quality_model(spark, folder).score(F.col("s")).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near-duplicates and whether it is the one to keep."""
    return near_duplicates(table(spark, folder, "documents")).drop("version")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), with_ids=False)


def _stored(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled token shards; the index has a row per sequence."""
    out = new_output_dir(spark, "training-order")
    index = write_training_order(
        table(spark, folder, "documents"), f"{out}/shards", vocabulary("word_bpe_49k.json"), end_id=49407, vocabulary_size=49408
    )
    return _stored(index, f"{out}/index")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and list their records."""
    out = new_output_dir(spark, "archived-pages")
    files = _stored(write_pages(table(spark, folder, "pages"), f"{out}/archives"), f"{out}/files")
    digest = verified_digest(F.col("payload_digest"), F.col("payload"))
    length = F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes")
    return read_archives(files).select(
        "page_id", length.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to", "target_uri"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, folder, "pages"))


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every document into pieces, and whether all of them decode to its text."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return segment_documents(table(spark, folder, "documents"), model)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five common filters remove from every language's documents, alone and in all their orders."""
    return audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic, for every document, learned outside the held-out fifth."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    scored = fit_toxicity_model(docs, labels.where(~held_out())).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
