"""Find equal texts by merging sorted runs of digests in a tree.

Every partition of the input is a run: its distinct texts, named by digests, each with the row
to keep so far. In every round, runs whose numbers differ only in the next few bits meet and
are merged into one, until a single run is left. A short digest orders a run; two entries are
merged only if the length and the SHA-256 of their texts agree as well. The answer takes the
same way back, from each merged run to the few that it was made of. So a text that fills a
third of the corpus is never gathered in one task: a round moves it once per run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.session import materialize

#: Runs that meet in one round, as a power of two.
MERGED_BITS = 4
#: A row number holds the number of its partition above this bit.
PARTITION_BIT = 33
TEXT = ["digest", "length", "sha256"]


def _merged(entries: DataFrame, bits: int) -> DataFrame:
    """Runs merged with those whose numbers are equal without the last ``bits``: one entry per text, in order."""
    return (entries.groupBy(F.shiftright("run", bits).alias("run"), *TEXT).agg(F.max("last").alias("last"), F.sum("rows").alias("rows"))
            .sortWithinPartitions("run", *TEXT))


def find_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``sha256`` of the text, per row of ``docs``.

    Of equal texts the row with the largest key stays. A null text equals an empty one. A null
    key is smaller than any other. Of equal texts with equal keys, also of rows that repeat
    whole, exactly one row stays. Other columns of ``docs`` play no part.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    named = materialize(docs.select(F.col(key).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.xxhash64(whole).alias("digest"),
                                    F.octet_length(whole).alias("length"), F.unhex(F.sha2(whole, 256)).alias("sha256")), "text-digests")
    row = F.struct(F.col("doc_id").alias("key"), F.col("row"))
    runs = [materialize(_merged(named.select(F.shiftright("row", PARTITION_BIT).alias("run"), *TEXT, row.alias("last"), F.lit(1).cast("long").alias("rows")), 0), "digest-runs")]
    left = runs[0].agg(F.max("run")).first()[0] or 0
    while left:
        runs.append(materialize(_merged(runs[-1], MERGED_BITS), "digest-runs"))
        left >>= MERGED_BITS

    def told(answers: DataFrame, run: DataFrame) -> DataFrame:
        """The answers for those entries of a run that it has in common with the merged one."""
        return (run.select("run", *TEXT).withColumn("_into", F.shiftright("run", MERGED_BITS))
                .join(answers.withColumnRenamed("run", "_into"), ["_into", *TEXT]).drop("_into"))

    answers = reduce(told, reversed(runs[:-1]), runs[-1].where("rows > 1"))
    found = named.withColumn("run", F.shiftright("row", PARTITION_BIT)).join(answers, ["run", *TEXT], "left")
    return found.select("doc_id", F.when(F.col("last").isNull(), F.col("doc_id")).otherwise(F.col("last.key")).alias("keep_id"),
                        F.coalesce("rows", F.lit(1)).alias("group_size"), (F.col("last").isNull() | (F.col("last.row") == F.col("row"))).alias("kept"), "sha256")
