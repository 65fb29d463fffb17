"""The star schema: five dimensions, the job fact and the job-requirement bridge.

- dimensions: one row per distinct value (null is a value) with the newest time seen;
- ``dim_requirements``: the stored dictionary plus every newly numbered name;
- ``fct_jobs``: the latest state of every job id with hashed foreign keys;
- ``fct_job_requirements``: distinct job and requirement pairs with the newest time.

Marts of several sets of snapshots merge in any order: every key keeps its newest row, which
the snapshot's path and the position in it tell apart from others of the same time. For that,
a mart is stored with a few columns more than it shows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar import schemas
from jobstar.functions.keys import surrogate_key
from jobstar.operators.dedup import keep_first, keep_last, latest_per_job
from jobstar.plans.staging import StagedBatch
from jobstar.session import materialize

SALARY_PARTS = ["salary_from", "salary_to", "salary_type", "salary_currency"]
_NUMERIC = {"salary_from", "salary_to"}

# Dimension name -> (natural key column in staging, column in the dimension, key column).
SIMPLE_DIMENSIONS = {
    "dim_companies": ("company_name", "company_name", "company_id"),
    "dim_categories": ("category", "category_name", "category_id"),
    "dim_seniority": ("seniority", "seniority_level", "seniority_id"),
}


def key_of(columns: list[str]) -> Column:
    return surrogate_key([(F.col(c), c in _NUMERIC) for c in columns])


def last_seen(jobs: DataFrame, columns: list[str], ts: str = "scraped_at") -> DataFrame:
    """Distinct values of ``columns`` (nulls as values) with the newest time they occur in."""
    return jobs.groupBy(*columns).agg(F.max(ts).alias(ts))


def simple_dimension(jobs: DataFrame, name: str) -> DataFrame:
    source, column, key = SIMPLE_DIMENSIONS[name]
    seen = last_seen(jobs, [source])
    return seen.select(key_of([source]).alias(key), F.col(source).alias(column), "scraped_at")


def salary_dimension(jobs: DataFrame) -> DataFrame:
    seen = last_seen(jobs, SALARY_PARTS)
    return seen.select(key_of(SALARY_PARTS).alias("salary_id"), *SALARY_PARTS, "scraped_at")


def lookup_key(value: Column, key: Column) -> Column:
    """Foreign key by exact match: null when the value is null, since null never equals
    null. The dimension holds a row for every staged value and its key is a hash of the
    value, so the match is computed without joining the dimension."""
    return F.when(value.isNotNull(), key)


def salary_key(jobs_cols: list[str] = SALARY_PARTS) -> Column:
    present = F.lit(True)
    for c in jobs_cols:
        present = present & F.col(c).isNotNull()
    return F.when(present, key_of(jobs_cols))


def fact_rows(jobs: DataFrame) -> DataFrame:
    """Staged jobs with their four foreign keys, in the fact's columns."""
    return jobs.select(
        "job_id",
        lookup_key(F.col("company_name"), key_of(["company_name"])).alias("company_id"),
        lookup_key(F.col("category"), key_of(["category"])).alias("category_id"),
        salary_key().alias("salary_id"),
        lookup_key(F.col("seniority"), key_of(["seniority"])).alias("seniority_id"),
        "title", "reference", "scraped_at", "city",
        F.lit(1).cast("long").alias("row_num"),
        "snapshot_path", "pos")


def job_facts(jobs: DataFrame) -> DataFrame:
    """Latest staged state per job id (null ids: one row per snapshot).

    Keys are hashes, which don't compress, so they are computed for the states that stay.
    """
    columns = ["job_id", "company_name", "category", "seniority", *SALARY_PARTS, "title", "reference", "scraped_at", "city", "snapshot_path", "pos"]
    return fact_rows(latest_per_job(jobs.select(*columns)))


def job_requirements(encoded: DataFrame) -> DataFrame:
    """Distinct job and requirement pairs with the newest time; a pair with a null part
    never merges, so it stays one row per snapshot."""
    whole = F.col("job_id").isNotNull() & F.col("requirement_id").isNotNull()
    pairs = encoded.select("job_id", "requirement_id", F.col("snapshot_ts").alias("scraped_at"), F.when(~whole, F.col("snapshot_path")).alias("snapshot_path"))
    return pairs.groupBy("job_id", "requirement_id", "snapshot_path").agg(F.max("scraped_at").alias("scraped_at"))


def requirement_names(batch: StagedBatch) -> DataFrame:
    """The stored dictionary plus every newly numbered name; ``stored`` tells them apart."""
    columns = ["requirement_id", "requirement_name", "scraped_at"]
    return (batch.req.stored.select(*columns, F.lit(True).alias("stored"))
            .unionByName(batch.req.assigned.select(*columns, F.lit(False).alias("stored"))))


#: What a staged batch contributes to each mart; only what the mart needs is staged.
PARTS: dict[str, Callable[[StagedBatch], DataFrame]] = {
    **{name: lambda batch, name=name: simple_dimension(batch.jobs, name) for name in SIMPLE_DIMENSIONS},
    "dim_salary_ranges": lambda batch: salary_dimension(batch.jobs),
    "dim_requirements": requirement_names,
    "fct_jobs": lambda batch: job_facts(batch.jobs),
    "fct_job_requirements": lambda batch: job_requirements(batch.encoded),
}
#: Columns that decide in which part of a stored mart a row lies.
KEYS = {
    "dim_companies": ["company_id"],
    "dim_categories": ["category_id"],
    "dim_seniority": ["seniority_id"],
    "dim_salary_ranges": ["salary_id"],
    "dim_requirements": ["requirement_name"],
    "fct_jobs": ["job_id"],
    "fct_job_requirements": ["job_id", "requirement_id"],
}


def shown(name: str, stored: DataFrame) -> DataFrame:
    """A mart without the columns that only merging needs."""
    return stored.select(*[f.name for f in schemas.MART_SCHEMAS[name].fields])


def newest_rows(name: str, rows: DataFrame, part: str) -> DataFrame:
    """One row per key of a mart from several versions of it, whatever their order.

    ``part`` is a column computed from the key. Rows already partitioned by it are not shuffled again.
    """
    if name == "fct_jobs":
        named = keep_last(rows.where("job_id is not null"), [part, "job_id"], F.struct("scraped_at", "snapshot_path", -F.col("pos")))
        return named.unionByName(keep_first(rows.where("job_id is null"), [part, "snapshot_path"], ["pos"]))
    if name == "dim_requirements":
        # A name keeps its id. A late snapshot can only show that it was seen earlier.
        new = rows.where("not stored").groupBy(part, "requirement_id", "requirement_name", "stored").agg(F.min("scraped_at").alias("scraped_at"))
        return rows.where("stored").unionByName(new)
    return rows.groupBy(*[c for c in rows.columns if c != "scraped_at"]).agg(F.max("scraped_at").alias("scraped_at"))


class Marts(Mapping[str, DataFrame]):
    """The seven marts by name, each computed when it is first asked for."""

    def __init__(self, make: Callable[[str], DataFrame]):
        self._make, self._made = make, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._made:
            self._made[name] = self._make(name)
        return self._made[name]

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.MART_NAMES)

    def __len__(self) -> int:
        return len(schemas.MART_NAMES)


def build_marts(batch: StagedBatch, write: bool = False) -> Marts:
    """The marts of one staged batch. With ``write`` each is written once, for callers who read them often."""

    def make(name: str) -> DataFrame:
        mart = shown(name, PARTS[name](batch))
        return materialize(mart, name) if write else mart

    return Marts(make)
