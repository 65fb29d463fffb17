"""Star-schema joins: attach dimension keys to staged jobs by exact match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALARY_PARTS = ["salary_from", "salary_to", "salary_type", "salary_currency"]


def lookup(jobs: DataFrame, dim: DataFrame, job_col: str, dim_col: str, key: str) -> DataFrame:
    """Left join on plain equality: a null value finds nothing, and each job keeps
    exactly one row because the dimension holds one row per value."""
    d = dim.select(F.col(dim_col).alias("_v"), F.col(key))
    return jobs.join(d, jobs[job_col] == d["_v"], "left").drop("_v")


def lookup_company(jobs: DataFrame, dim_companies: DataFrame) -> DataFrame:
    return lookup(jobs, dim_companies, "company_name", "company_name", "company_id")


def lookup_category(jobs: DataFrame, dim_categories: DataFrame) -> DataFrame:
    return lookup(jobs, dim_categories, "category", "category_name", "category_id")


def lookup_seniority(jobs: DataFrame, dim_seniority: DataFrame) -> DataFrame:
    return lookup(jobs, dim_seniority, "seniority", "seniority_level", "seniority_id")


def lookup_salary(jobs: DataFrame, dim_salary: DataFrame) -> DataFrame:
    """Equality on all four salary parts; any null part finds nothing, although the
    dimension holds tuples with nulls."""
    d = dim_salary.select(*[F.col(c).alias(f"_{c}") for c in SALARY_PARTS], "salary_id")
    cond = None
    for c in SALARY_PARTS:
        e = jobs[c] == d[f"_{c}"]
        cond = e if cond is None else cond & e
    return jobs.join(d, cond, "left").drop(*[f"_{c}" for c in SALARY_PARTS])


def collapse_pairs(encoded: DataFrame) -> DataFrame:
    """One row per snapshot and distinct (job_id, requirement_id), nulls as values, with
    the number of mentions.

    The mentions of a job travel side by side, so that its id is compressed away. Those without a
    job are dealt by requirement."""
    owner = F.xxhash64("snapshot_ts", F.coalesce(F.col("job_id"), F.col("requirement_id").cast("string")))
    return (encoded.select("snapshot_ts", "job_id", "requirement_id", owner.alias("_owner")).repartition("_owner")
            .groupBy("_owner", "snapshot_ts", "job_id", "requirement_id")
            .agg(F.count(F.lit(1)).alias("mentions")).drop("_owner"))
