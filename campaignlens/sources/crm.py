"""Reading the raw tables of the organizing CRM.

Each table is read from ``<source>/<name>.parquet`` and projected to its
declared schema: declared columns in declared order, cast to the declared type
(ANSI casts, so a value that cannot be read fails the job). Extra columns in
the file are dropped and a missing declared column is an error; nothing is
trimmed, deduplicated or filtered.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Declared schema of every CRM table, as Spark DDL.
TABLE_SCHEMAS: dict[str, str] = {
    "campaigns": "id BIGINT, name STRING, created_at TIMESTAMP_NTZ",
    "tag_categories": "id BIGINT, name STRING",
    "tags": "id BIGINT, name STRING, tag_category_id BIGINT",
    "entities": (
        "id BIGINT, interact_id STRING, first_name STRING, middle_name STRING, "
        "last_name STRING, nickname STRING, suffix STRING, created_at TIMESTAMP_NTZ"
    ),
    "campaigns_entities": (
        "entity_id BIGINT, campaign_id BIGINT, created_at TIMESTAMP_NTZ, "
        "latest_assessment_level INT"
    ),
    "taggable_logbook": (
        "id BIGINT, taggable_id BIGINT, tag_id BIGINT, campaign_id BIGINT, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, deleted_at TIMESTAMP_NTZ, "
        "created_by BIGINT"
    ),
    "global_notes": "id BIGINT, owner_id BIGINT, text STRING, created_at TIMESTAMP_NTZ",
    "emails": "id BIGINT, owner_id BIGINT, email STRING, status STRING, created_at TIMESTAMP_NTZ",
    "phone_numbers": (
        "id BIGINT, owner_id BIGINT, number STRING, status STRING, created_at TIMESTAMP_NTZ"
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)


class MissingColumnError(ValueError):
    """A declared column is absent from a table's file."""


def declared_schema(name: str) -> StructType:
    """The declared ``StructType`` of one CRM table."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown CRM table {name!r}; known: {', '.join(TABLE_NAMES)}")
    return StructType.fromDDL(TABLE_SCHEMAS[name])


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def stream_path(source: str, name: str) -> str:
    """A path pattern for reading a table as a file stream.

    The stream source lists a folder, so a table stored as a single file is
    named by a one-match glob (first letter in brackets); for a table stored
    as a folder the same pattern matches the folder.
    """
    return f"{source.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Project any DataFrame to a table's declared schema.

    Column lookup is by exact name. A missing column raises
    ``MissingColumnError`` before any job runs; unreadable values fail the job
    that reads them, in ANSI mode or not.
    """
    schema = declared_schema(name)
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"table {name!r} lacks declared column(s): {', '.join(missing)}")
    return df.select(*[_as_type(df.schema[f.name], f).alias(f.name) for f in schema.fields])


def _as_type(found: StructField, declared: StructField) -> Column:
    """The column in its declared type; a value without a counterpart in it raises."""
    column = F.col(found.name)
    if found.dataType == declared.dataType:
        return column
    cast = column.try_cast(declared.dataType)
    message = F.concat(F.lit(f"unreadable value in column {found.name}: "), column.cast("string"))
    return F.when(column.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast)


def table_scan(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one CRM table by name in its declared schema.

    Only the file footers are read here; column pruning and filters of later
    steps still reach the Parquet scan because the projection is a plain
    ``select`` of casts.
    """
    return conform(spark.read.parquet(table_path(source, name)), name)


@dataclass
class CrmTables:
    """The nine CRM tables of one source, read lazily and once each."""

    spark: SparkSession
    source: str
    _frames: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = table_scan(self.spark, self.source, name)
        return self._frames[name]

    @property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns")

    @property
    def tag_categories(self) -> DataFrame:
        return self.table("tag_categories")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @property
    def entities(self) -> DataFrame:
        return self.table("entities")

    @property
    def memberships(self) -> DataFrame:
        return self.table("campaigns_entities")

    @property
    def logbook(self) -> DataFrame:
        return self.table("taggable_logbook")

    @property
    def notes(self) -> DataFrame:
        return self.table("global_notes")

    @property
    def emails(self) -> DataFrame:
        return self.table("emails")

    @property
    def phones(self) -> DataFrame:
        return self.table("phone_numbers")

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "CrmTables":
        """Bundle DataFrames already in memory (each is conformed to its schema)."""
        bundle = cls(spark, source="<frames>")
        for name, df in frames.items():
            bundle._frames[name] = conform(df, name)
        return bundle


def load_tables(spark: SparkSession, source: str) -> CrmTables:
    """The CRM tables stored as ``<source>/<table>.parquet``."""
    return CrmTables(spark, source)
