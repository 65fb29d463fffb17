"""Remove runs of lines that occur more than once in a corpus.

Two consecutive lines that occur again, alone or within a longer run, stay in the document
with the smallest key and go from all others. Pairs of lines overlap, so a run is found from
its first line to its last, wherever it stands. Documents are cut into chunks of pairs where
the hash of a pair says so. Equal passages get equal chunks, whose pairs are compared once for
all documents that hold them. Hashes only find the pairs that may occur again; the lines
themselves are then compared, so different lines are never taken for equal ones. Everything is
expressed in Spark functions and stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One in so many pairs of lines ends a chunk. This changes the work, not the result.
PAIRS_PER_CHUNK = 4


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_hash(*values: Column) -> Column:
    """Finds lines that may be equal. Their texts decide, so this changes the work, not the result."""
    return F.xxhash64(*values)


def line_chunks(lines: Column, per_chunk: int = PAIRS_PER_CHUNK) -> Column:
    """Chunks of an array of two or more lines: ``first`` line (from 0) and hashes of the ``pairs`` that start from there on."""
    def paired(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(2), F.size(hashes)), lambda after, i: line_hash(F.get(hashes, i), after))

    def cut(pairs: Column) -> Column:
        stops = F.filter(F.sequence(F.lit(1), F.size(pairs)),
                         lambda i: (i == F.size(pairs)) | (F.pmod(F.get(pairs, i - 1), F.lit(per_chunk)) == 0))
        return bind(stops, lambda stops: F.transform(stops, lambda stop, i: bind(
            F.when(i > 0, F.get(stops, i - 1)).otherwise(0),
            lambda first: F.struct(first.alias("first"), F.slice(pairs, first + 1, stop - first).alias("pairs")))))

    return bind(bind(F.transform(lines, lambda line: line_hash(line)), paired), cut)


def with_lines(docs: DataFrame, text: str, key: str, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was ``found`` for each text, which is named by its key and hash (``_owner``, ``_digest``)."""
    return docs.join(found, F.col(key).eqNullSafe(F.col("_owner")) & (F.xxhash64(text) == F.col("_digest")), how)


def candidate_pairs(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``_starts``: the lines of each text (from 0) that begin a pair whose hash occurs more than once."""
    held = (docs.where(F.col(text).contains("\n"))
            .select(F.col(key).alias("_owner"), F.xxhash64(text).alias("_digest"), F.explode(line_chunks(split_lines(F.col(text)))).alias("_chunk"))
            .select("_owner", "_digest", "_chunk.first", "_chunk.pairs"))
    pairs = held.groupBy("pairs").agg(F.count(F.lit(1)).alias("n")).select("pairs", "n", F.posexplode("pairs").alias("at", "pair"))
    again = pairs.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").select("pair")
    told = pairs.join(again, "pair").groupBy("pairs").agg(F.collect_list("at").alias("told"))
    return (held.join(told, "pairs").groupBy("_owner", "_digest")
            .agg(F.array_distinct(F.flatten(F.collect_list(F.transform("told", lambda at: F.col("first") + at)))).alias("_starts")))


def repeated_lines(docs: DataFrame, text: str, key: str) -> DataFrame:
    """``_lines`` (from 0) that go from each text, which is named by its key and hash (``_owner``, ``_digest``)."""
    both = lambda lines: F.transform("_starts", lambda i: F.struct(i.alias("line"), F.concat_ws("\n", F.get(lines, i), F.get(lines, i + 1)).alias("pair")))
    pairs = (with_lines(docs, text, key, candidate_pairs(docs, text, key), "inner")
             .select("_owner", "_digest", F.explode(bind(split_lines(F.col(text)), both)).alias("_pair"))
             .select("_owner", "_digest", "_pair.line", "_pair.pair"))
    # The first occurrence names a pair from here on. Null keys come last.
    place = F.struct(F.col("_owner").isNull().alias("none"), F.col("_owner").alias("key"), "_digest", "line")
    firsts = pairs.groupBy("pair").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select("pair", "kept")
    found = pairs.join(firsts, "pair").select("_owner", "_digest", "line", "kept")
    earliest = F.min("line").over(Window.partitionBy("_owner", "_digest", "kept"))
    return (found.withColumn("_goes", ~F.col("kept.key").eqNullSafe(F.col("_owner")) | (F.col("line") >= earliest + 2)).where("_goes")
            .groupBy("_owner", "_digest").agg(F.array_distinct(F.flatten(F.collect_list(F.array(F.col("line"), F.col("line") + 1)))).alias("_lines")))


def dedup_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", counts: str = "line_counts") -> DataFrame:
    """``docs`` with repeated runs of lines removed from ``text`` and a struct ``counts`` of ``lines`` and ``removed`` lines.

    Of two lines that occur again together, the first occurrence in the document with the smallest
    key stays. Rows with equal keys count as one document and lose nothing to each other; a null key
    loses to any other. A null text stays null with 0 lines; other columns pass unchanged.
    """
    def kept(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_lines"))
        return F.struct(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"),
                        F.size(lines).cast("long").alias("lines"), F.size("_lines").cast("long").alias("removed"))

    whole = F.struct(F.col(text).alias("text"), F.coalesce(F.size(split_lines(F.col(text))), F.lit(0)).cast("long").alias("lines"),
                     F.lit(0).cast("long").alias("removed"))
    result = F.when(F.col("_lines").isNotNull(), bind(split_lines(F.col(text)), kept)).otherwise(whole)
    joined = with_lines(docs, text, key, repeated_lines(docs, text, key), "left").withColumn("_result", result)
    return joined.select(*[F.col("_result.text").alias(c) if c == text else F.col(c) for c in docs.columns],
                         F.struct("_result.lines", "_result.removed").alias(counts))
