"""Keep one row per key by an ordering: the first posting per reference, the latest job.

These are written as aggregations (``min_by``/``max_by``) rather than ``row_number``
windows. An aggregation combines rows on the map side, so a hot key (all postings
without a reference, one company's many listings) is reduced before the shuffle instead
of landing whole in one task, and exact copies of a row collapse on the way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one bitmap covers: as many as ``bitmap_construct_agg`` has bits.
BITMAP_ROWS = 1 << 15


def _pick(df: DataFrame, keys: Sequence[str], order: Column, largest: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    chooser = F.max_by if largest else F.min_by
    picked = df.groupBy(*keys).agg(chooser(row, order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (null is one value): the row with the smallest ``order``."""
    return _pick(df, keys, F.struct(*[F.col(c) for c in order]), largest=False).select(*df.columns)


def keep_last(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per ``keys`` (null is one value): the row with the largest ``order``."""
    return _pick(df, keys, order, largest=True).select(*df.columns)


def keep_first_in_place(df: DataFrame, keys: Sequence[str], pos: str,
                        write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``keep_first`` for many wide rows: one row per ``keys`` (null is one value), that with the smallest ``pos``.

    The rows are written once, and neither sorted nor shuffled. Only their keys are, to choose
    the rows that stay. These are marked in bitmaps, one bit a row, which every reader
    of the rows gets. ``write`` stores a table under a name and returns what reads back.
    """
    rows = write(df.withColumn("_row", F.monotonically_increasing_id()), "rows")
    block, bit = F.shiftright("_row", 15), F.col("_row") % BITMAP_ROWS
    # A missing position comes first, as in every ascending order.
    first = F.min_by("_row", F.coalesce(F.col(pos), F.lit(-(2**63))))
    chosen = rows.groupBy(*keys).agg(first.alias("_row")).select(block.alias("_block"), bit.alias("_bit"))
    marks = write(chosen.repartition("_block").groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_marks")), "kept")
    byte = F.conv(F.hex(F.substring("_marks", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_block", block).join(F.broadcast(marks), "_block")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*df.columns))


def dedup_keep_first(postings: DataFrame, snapshot: str = "snapshot_path",
                     reference: str = "reference", pos: str = "pos") -> DataFrame:
    """Within each snapshot keep the first posting per reference in array order.

    All postings with a null reference count as one value, so only the first survives.
    """
    return keep_first(postings, [snapshot, reference], [pos])


def latest_per_job(jobs: DataFrame, job_id: str = "job_id", ts: str = "scraped_at",
                   pos: str = "pos", snapshot: str = "snapshot_path") -> DataFrame:
    """Latest state of every job: newest snapshot, lowest position there.

    Rows with a null job id never merge with each other across snapshots; each snapshot
    having any keeps its lowest-position one.
    """
    order = F.struct(F.col(ts), F.col(snapshot), -F.col(pos))
    named = keep_last(jobs.where(F.col(job_id).isNotNull()), [job_id], order)
    unnamed = keep_first(jobs.where(F.col(job_id).isNull()), [snapshot], [pos])
    return named.unionByName(unnamed)


def lowest_pos_per_job(staged: DataFrame) -> DataFrame:
    """One row per snapshot and job id (null is one value): lowest pos and how many
    staged jobs share the id."""
    return (staged.groupBy("snapshot_path", "snapshot_ts", "job_id")
            .agg(F.min("pos").alias("pos"), F.count(F.lit(1)).alias("listed")))


def newest_first(ts: Column) -> Column:
    """A sort key putting the newest time first in an ascending order, null times last."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.coalesce(-micros, F.lit(2**63 - 1))


def latest_by_id(rows: DataFrame, key: str, ts: str, name: str) -> DataFrame:
    """Newest row per ``key`` (null is one value); ties go to the smaller ``name``
    (byte order), null last."""
    order = [newest_first(F.col(ts)).alias("_t"), F.col(name).isNull().alias("_n"), F.col(name).alias("_v")]
    return _pick(rows, [key], F.struct(*order), largest=False).select(*rows.columns)
