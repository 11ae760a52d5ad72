"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on all that its predecessor kept
and returns a DataFrame, which `run` stores as Parquet and reads again for the
next one. Documents of low quality go first, then those that fail the quality
rules, then all but one of each group of near-duplicates; the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens.llm.jobs import trained_quality_model, vocabulary
from campaignlens.llm.near_duplicates import keep_one_of_each
from campaignlens.llm.packing import pack_documents
from campaignlens.llm.quality_model import keep_by_quality
from campaignlens.llm.quality_rules import keep_by_rules
from campaignlens.plans.storage import new_output_dir


def quality_model_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the classifier, trained on the folder's labels, does not reject."""
    return keep_by_quality(docs, trained_quality_model(spark, folder))


def quality_rules_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that pass the corpus policy of quality rules."""
    return keep_by_rules(docs)


def near_duplicates_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, with their token ids."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", quality_model_stage),
    ("quality rules", quality_rules_stage),
    ("near-duplicates", near_duplicates_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's documents; returns the packed pieces."""
    out = new_output_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{out}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
