"""Near-duplicate postings: jobs of one company whose requirement sets nearly coincide.

Comparing every pair of jobs inside a company is quadratic, and one company can hold a
tenth of all jobs. MinHash signatures with banding (locality-sensitive hashing) turn the
search into an equi-join: two jobs become candidates only when one band of their
signatures agrees, and every candidate is then checked with its exact Jaccard
similarity, so no false pair is returned.

With 16 bands of 4 hashes a pair with similarity 0.8 shares a band with probability
1 - (1 - 0.8^4)^16 > 0.999.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.session import materialize

BANDS = 16
ROWS_PER_BAND = 4


def requirement_sets(marts: Mapping[str, DataFrame], min_size: int = 3) -> DataFrame:
    """``job_id``, ``company_id`` and the sorted set of its non-null requirement ids, for
    jobs with a company and at least ``min_size`` requirements."""
    b = marts["fct_job_requirements"].where(F.col("job_id").isNotNull() & F.col("requirement_id").isNotNull())
    sets = (b.groupBy("job_id").agg(F.array_sort(F.collect_set("requirement_id")).alias("reqs"))
            .where(F.size("reqs") >= min_size))
    jobs = (marts["fct_jobs"].where(F.col("job_id").isNotNull() & F.col("company_id").isNotNull())
            .select("job_id", "company_id").dropDuplicates(["job_id"]))
    return sets.join(jobs, "job_id")


def minhash_bands(sets: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """One row per job and band: ``band`` and ``bucket`` (hash of that band's minima)."""
    k = bands * rows
    least = lambda i: F.array_min(F.transform("reqs", lambda r: F.xxhash64(F.lit(i), r)))
    mins = sets.select("job_id", "company_id", *[least(i).alias(f"h{i}") for i in range(k)])
    band_cols = [F.struct(F.lit(b).alias("band"),
                          F.xxhash64(*[F.col(f"h{b * rows + j}") for j in range(rows)]).alias("bucket"))
                 for b in range(bands)]
    return (mins.select("job_id", "company_id", F.explode(F.array(*band_cols)).alias("x"))
            .select("job_id", "company_id", "x.band", "x.bucket"))


def near_duplicate_postings(marts: Mapping[str, DataFrame], threshold: float = 0.8) -> DataFrame:
    """Pairs ``job_a < job_b`` at one company with Jaccard similarity >= ``threshold``.

    Jobs of a company with equal sets are one group. Groups are compared once, and their jobs
    are paired at the end.
    """
    sets = materialize(requirement_sets(marts).withColumn("group", F.xxhash64("company_id", "reqs")), "job-requirement-sets")
    groups = materialize(sets.groupBy("company_id", "group").agg(F.first("reqs").alias("reqs")), "requirement-sets")
    keys = minhash_bands(groups.withColumnRenamed("group", "job_id")).withColumnRenamed("job_id", "group")
    a = keys.select(F.col("group").alias("a"), "company_id", "band", "bucket")
    b = keys.select(F.col("group").alias("b"), "company_id", "band", "bucket")
    candidates = a.join(b, ["company_id", "band", "bucket"]).where("a < b").select("a", "b").distinct()
    of = lambda side: groups.select(F.col("group").alias(side), F.col("reqs").alias(f"reqs_{side}"))
    similarity = F.size(F.array_intersect("reqs_a", "reqs_b")) / F.size(F.array_union("reqs_a", "reqs_b"))
    close = (candidates.join(of("a"), "a").join(of("b"), "b").select("a", "b", similarity.alias("similarity"))
             .where(F.col("similarity") >= threshold))
    same = groups.select(F.col("group").alias("a"), F.col("group").alias("b"), F.lit(1.0).alias("similarity"))
    jobs = sets.select("job_id", "group")
    pairs = (close.unionByName(same).join(jobs.toDF("x", "a"), "a").join(jobs.toDF("y", "b"), "b")
             .where((F.col("x") < F.col("y")) | ((F.col("a") != F.col("b")) & (F.col("x") != F.col("y")))))
    return pairs.select(F.least("x", "y").alias("job_a"), F.greatest("x", "y").alias("job_b"), "similarity")
