"""Selection over landed postings: requested categories, newest postings, per-snapshot quotas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Page sizes the fetcher requests: the first load and every later one.
FIRST_LOAD_SIZE = 1500
DAILY_LOAD_SIZE = 50


def category_filter(postings: DataFrame, categories: DataFrame, column: str = "category") -> DataFrame:
    """Postings whose category equals a requested category exactly (case and spaces
    matter; null never matches). The requested list is a semi-join side, not collected."""
    wanted = categories.select(F.col("category").alias("_wanted")).distinct()
    return postings.join(wanted, postings[column] == wanted["_wanted"], "left_semi")


def newest_postings(scan: DataFrame, n: int = 50) -> DataFrame:
    """Top-n postings: latest snapshot first, then array order, ranked 1..n. Copies of a row count once.

    The places are chosen first, from three narrow columns, and only their postings are then
    fetched in full.
    """
    place = ["snapshot_ts", "pos", "source"]
    order = [F.col("snapshot_ts").desc(), F.col("pos").asc(), F.col("source").asc()]
    top = scan.select(*place).distinct().orderBy(*order).limit(n)
    # At most n rows remain, so numbering them in one partition and broadcasting them are bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return scan.join(F.broadcast(ranked), place).dropDuplicates(["rank"])


def snapshot_quota(scan: DataFrame, snapshots: DataFrame, first_size: int = FIRST_LOAD_SIZE,
                   later_size: int = DAILY_LOAD_SIZE) -> DataFrame:
    """Per snapshot keep the first postings in array order: ``first_size`` for the
    earliest snapshot (empty snapshots count), ``later_size`` for every later one.
    Positions come from the array, so this is a filter against the earliest time. Copies of
    a row are dropped after it, when few rows are left."""
    earliest = snapshots.agg(F.min("snapshot_ts")).scalar()
    quota = F.when(F.col("snapshot_ts") == earliest, F.lit(first_size)).otherwise(F.lit(later_size))
    return scan.where(F.col("pos") < quota).dropDuplicates(["source", "pos"])
