"""Staging: raw postings to ``stg_jobs``, ``stg_requirements`` and ``stg_job_requirements``.

Per snapshot the first posting per reference survives (null references count as one
value). The survivors' requirement tiles become mentions; names missing from the
dictionary get gap-free ids after its largest id in order of first mention, and every
mention is encoded with the extended dictionary.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar import schemas
from jobstar.functions.nested import first_city, first_seniority, requirement_tiles, rounded
from jobstar.operators import ids
from jobstar.operators.dedup import dedup_keep_first, keep_first_in_place
from jobstar.session import materialize
from jobstar.sources.raw import posting_rows
from jobstar.sources.tables import RawTables

STAGED_COLUMNS = ["snapshot_path"] + schemas.STG_JOB_COLUMNS + ["requirements"]


def stage_rows(rows: DataFrame) -> DataFrame:
    """Flatten postings to the staging columns, per row and before any shuffle.

    The lists shrink to what staging keeps (first city, first seniority level, the
    requirement tiles), so the deduplication shuffle moves narrow rows.
    """
    return rows.select(
        "snapshot_path",
        F.col("id").alias("job_id"),
        F.col("name").alias("company_name"),
        "title",
        "category",
        first_seniority("seniority").alias("seniority"),
        "reference",
        rounded(F.col("salary.from")).alias("salary_from"),
        rounded(F.col("salary.to")).alias("salary_to"),
        F.col("salary.type").alias("salary_type"),
        F.col("salary.currency").alias("salary_currency"),
        first_city("location").alias("city"),
        F.col("snapshot_ts").alias("scraped_at"),
        "pos",
        requirement_tiles("tiles").alias("requirements"),
    )


def staged_jobs(rows: DataFrame) -> DataFrame:
    """Deduplicated postings with their requirement tiles; copies of a row collapse too."""
    return dedup_keep_first(stage_rows(rows), "snapshot_path", "reference", "pos").select(*STAGED_COLUMNS)


def staged_from(tables: RawTables) -> DataFrame:
    return staged_jobs(posting_rows(tables, distinct=False))


def stg_jobs(staged: DataFrame) -> DataFrame:
    return staged.select(*schemas.STG_JOB_COLUMNS)


def requirement_mentions(staged: DataFrame) -> DataFrame:
    """One row per requirement tile of a staged job: snapshot, time, pos, tile_pos,
    job_id and the exact name (null allowed)."""
    exploded = staged.select("snapshot_path", F.col("scraped_at").alias("snapshot_ts"), "pos", "job_id",
                             F.explode("requirements").alias("t"))
    return exploded.select("snapshot_path", "snapshot_ts", "pos", F.col("t.tile_pos").alias("tile_pos"),
                           "job_id", F.col("t.name").alias("requirement_name"))


@dataclass
class RequirementIds:
    """New names with their ids and the dictionary they extend."""

    stored: DataFrame          # requirement_id, requirement_name, scraped_at (as stored)
    assigned: DataFrame        # requirement_id, requirement_name, scraped_at = first snapshot time

    @property
    def dictionary(self) -> DataFrame:
        """Stored rows plus new rows: the accumulated dictionary."""
        return self.stored.select("requirement_id", "requirement_name", "scraped_at").unionByName(self.assigned)

    @property
    def name_map(self) -> DataFrame:
        return ids.name_to_id(self.dictionary)


def assign_requirement_ids(first: DataFrame, stored: DataFrame) -> RequirementIds:
    """Number the names first mentioned in ``first`` and missing from ``stored`` after its largest id."""
    missing = ids.new_names(first, stored)
    start = stored.agg(F.coalesce(F.max("requirement_id"), F.lit(0).cast("long"))).scalar()
    numbered = ids.assign_sequential_ids(missing, start)
    assigned = numbered.select("requirement_id", "requirement_name", F.col("first_ts").alias("scraped_at"))
    return RequirementIds(stored, assigned)


def encoded_mentions(mentions: DataFrame, req: RequirementIds) -> DataFrame:
    return ids.encode_mentions(mentions, req.name_map)


def stg_requirements(req: RequirementIds) -> DataFrame:
    return req.assigned.select("requirement_id", "requirement_name", "scraped_at")


def stg_job_requirements(encoded: DataFrame) -> DataFrame:
    return encoded.select("job_id", "requirement_id", F.col("snapshot_ts").alias("scraped_at"))


class StagedBatch:
    """Everything staged from a set of posting rows, each part computed when it is first used.

    A part that several others need is written as Parquet, into ``folder`` when given, else under
    the shared checkpoint folder. They read it without parsing the raw snapshots again, and a
    lost executor does not send the work back to the raw layer.
    """

    def __init__(self, rows: DataFrame, stored: DataFrame, folder: str | None = None):
        self.rows, self.stored, self.folder = rows, stored, folder

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if self.folder is None:
            return materialize(df, f"staged-{name}")
        path = os.path.join(self.folder, name)
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    @cached_property
    def jobs(self) -> DataFrame:
        """``STAGED_COLUMNS`` of every staged job."""
        return keep_first_in_place(stage_rows(self.rows), ["snapshot_path", "reference"], "pos",
                                   lambda df, part: self._keep(df, f"jobs-{part}")).select(*STAGED_COLUMNS)

    @cached_property
    def mentions(self) -> DataFrame:
        """Requirement mentions of the staged jobs."""
        return requirement_mentions(self.jobs)

    @cached_property
    def first(self) -> DataFrame:
        """First mention of every mentioned name."""
        return ids.first_mentions(self.mentions)

    @cached_property
    def req(self) -> RequirementIds:
        """Ids of the names that the stored dictionary lacks."""
        found = assign_requirement_ids(self.first, self.stored)
        return RequirementIds(found.stored, self._keep(found.assigned, "assigned"))

    @cached_property
    def encoded(self) -> DataFrame:
        """Mentions with their ``requirement_id``."""
        return encoded_mentions(self.mentions, self.req)


def stage(tables: RawTables, stored_dictionary: DataFrame, rows: DataFrame | None = None,
          folder: str | None = None) -> StagedBatch:
    """Stage every usable snapshot (or the given posting rows) against a dictionary."""
    return StagedBatch(rows if rows is not None else posting_rows(tables, distinct=False), stored_dictionary, folder)
