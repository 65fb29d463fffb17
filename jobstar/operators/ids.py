"""Requirement ids: first mentions, new names, gap-free numbering, the name-to-id map.

Ids follow the order of first mention: snapshot time, then position in the postings
array, then position in the tile list. Names match exactly (``Python`` and ``python``
differ) and a null name is a name like any other, hence the null-safe joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobstar.session import materialize

FIRST_ORDER = ["first_ts", "first_pos", "first_tile_pos"]


def mention_order(ts: str = "snapshot_ts", pos: str = "pos", tile_pos: str = "tile_pos") -> Column:
    """(time, pos, tile_pos) as one number, in the same order; a missing position comes first.

    58 bits hold any time in microseconds, 36 the position in the postings array and 31 that in the tile list.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts))
    place = F.greatest(F.lit(-1), F.least(F.coalesce(F.col(pos), F.lit(-1)), F.lit((1 << 36) - 1)))
    shifted = micros.cast("decimal(18,0)") * F.lit(1 << 36).cast("decimal(11,0)") + place.cast("decimal(11,0)")
    return (shifted * F.lit(1 << 31).cast("decimal(10,0)") + F.col(tile_pos).cast("decimal(10,0)")).cast("decimal(38,0)")


def first_mentions(mentions: DataFrame, name: str = "requirement_name") -> DataFrame:
    """Each distinct name with the smallest (time, pos, tile_pos) of its mentions and the
    number of mentions.

    The place of a mention is compared as one number. So Spark keeps one entry per name while it
    reads, where a struct would make it sort, and spill, all mentions.
    """
    placed = mentions.select(name, "snapshot_ts", "pos", "tile_pos", mention_order().alias("_order"))
    return (placed.groupBy(name)
            .agg(F.min("snapshot_ts").alias("first_ts"), F.min_by("pos", "_order").alias("first_pos"),
                 F.min_by("tile_pos", "_order").alias("first_tile_pos"), F.count(F.lit(1)).alias("mentions")))


def new_names(first: DataFrame, dictionary: DataFrame, name: str = "requirement_name") -> DataFrame:
    """Names absent from the dictionary, compared as exact text with null equal to null.
    Every stored row counts, whatever its id."""
    known = dictionary.select(F.col(name).alias("_known"))
    return first.join(known, first[name].eqNullSafe(known["_known"]), "left_anti")


def number_in_order(df: DataFrame, order: Sequence[str], start: Column, id_col: str,
                    partitions: int | None = None) -> DataFrame:
    """Give the rows ids ``start + 1, start + 2, ...`` in ``order`` (a total order).

    A global ``row_number`` would pull every row into one task. Instead rows are range
    partitioned on the order, numbered inside each range, and shifted by the running
    total of the earlier ranges; only one count per range passes through a single task,
    and that small table is broadcast back.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order]
    ranged = df.repartitionByRange(n, *cols).withColumn("_range", F.spark_partition_id())
    numbered = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_range").orderBy(*cols)))
    # The range bounds come from a sample of the input, so two executions of the range
    # shuffle may cut differently; fix one numbering before counting the ranges.
    numbered = materialize(numbered, "numbered-ranges")
    counts = numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_range")
            .withColumn(id_col, (start + F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_range", "_local", "_offset"))


def assign_sequential_ids(first_new: DataFrame, start: Column, name: str = "requirement_name",
                          id_col: str = "requirement_id") -> DataFrame:
    """Ids ``start + 1 ...`` for new names in first-mention order; ``start`` is the largest
    id already in use (a scalar column). The name closes the order so it is total even
    when two snapshots share a time."""
    order = FIRST_ORDER + ["_name_null", "_name"]
    keyed = first_new.withColumn("_name_null", F.col(name).isNull()).withColumn("_name", F.col(name))
    return number_in_order(keyed, order, start, id_col).drop("_name_null", "_name")


def extend_dictionary(stored: DataFrame, assigned: DataFrame) -> DataFrame:
    """Stored rows (``is_new`` false) plus newly numbered names (``is_new`` true)."""
    old = stored.select("requirement_id", "requirement_name", F.lit(False).alias("is_new"))
    new = assigned.select("requirement_id", "requirement_name", F.lit(True).alias("is_new"))
    return old.unionByName(new)


def name_to_id(dictionary: DataFrame) -> DataFrame:
    """One id per name. A name stored more than once maps to its most recently stored row
    (ties: larger id), as a later write of the same name replaces the earlier one."""
    order = F.struct(F.coalesce(F.col("scraped_at"), F.lit("0001-01-01").cast("timestamp_ntz")),
                     F.coalesce(F.col("requirement_id"), F.lit(-(2**63))))
    return (dictionary.groupBy("requirement_name")
            .agg(F.max_by(F.col("requirement_id"), order).alias("requirement_id")))


def encode_mentions(mentions: DataFrame, names: DataFrame, name: str = "requirement_name") -> DataFrame:
    """Attach to every mention the id of its name (null-safe exact match); repeats kept.

    The name map is as small as the vocabulary; adaptive execution broadcasts it when its
    measured size allows and otherwise splits a hot name across tasks.
    """
    lookup = names.select(F.col(name).alias("_name"), F.col("requirement_id"))
    return (mentions.join(lookup, mentions[name].eqNullSafe(lookup["_name"]), "left")
            .drop("_name"))
