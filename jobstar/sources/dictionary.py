"""The stored requirement dictionary: numeric ids and exact names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar import schemas
from jobstar.functions.keys import coerce_id
from jobstar.sources.tables import read_optional


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Stored rows with ids read as numbers and the stored ``scraped_at`` kept.

    A dictionary that does not exist reads as empty, so ids start at 1. One that exists
    but cannot be read fails the job: restarting ids would rename existing requirements.
    """
    stored = read_optional(spark, path, schemas.DICTIONARY)
    cols = stored.columns
    scraped = F.col("scraped_at").cast("timestamp_ntz") if "scraped_at" in cols else F.lit(None).cast("timestamp_ntz")
    return stored.select(coerce_id("requirement_id").alias("requirement_id"),
                         F.col("requirement_name").cast("string").alias("requirement_name"),
                         scraped.alias("scraped_at"))


def dictionary_scan(spark: SparkSession, path: str) -> DataFrame:
    """``requirement_id`` (number or null) and exact ``requirement_name`` per stored row."""
    return read_dictionary(spark, path).select("requirement_id", "requirement_name")


def coerce_stored_ids(stored_raw: DataFrame) -> DataFrame:
    """Stored text ids next to their numeric reading."""
    return stored_raw.select(F.col("requirement_id").alias("raw_id"),
                             coerce_id("requirement_id").alias("requirement_id"))


def max_requirement_id(dictionary: DataFrame) -> DataFrame:
    """Single row ``max_id``: the highest numeric id, or 0 when there is none."""
    return dictionary.agg(F.coalesce(F.max("requirement_id"), F.lit(0).cast("long")).alias("max_id"))
