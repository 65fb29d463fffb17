"""Runnable jobs over a raw-layer folder.

Every function here takes a ``SparkSession`` and the folder holding the raw tables
(``postings``, ``envelopes``, ``landed_files``, ``load_runs``,
``requirement_dictionary``, ``requested_categories`` as Parquet) and returns a
``DataFrame``. Jobs that write (staging, marts, landing) write under the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobstar import schemas
from jobstar.functions.keys import surrogate_key
from jobstar.functions.nested import first_city, first_seniority
from jobstar.functions.paths import OBJECT_TIME, batch_time_text, path_time, snapshot_prefix
from jobstar.operators import ids, quality, selection, star
from jobstar.operators.dedup import (dedup_keep_first, keep_first, keep_first_in_place, latest_by_id, latest_per_job,
                                     lowest_pos_per_job)
from jobstar.operators.flatten import flatten_structs
from jobstar.plans import batch as batchlib
from jobstar.plans import graph, reports, similarity
from jobstar.plans import marts as martlib
from jobstar.plans import reconciliation
from jobstar.plans import refresh as refreshlib
from jobstar.plans.staging import (StagedBatch, stage, stg_job_requirements,
                                   stg_jobs as stg_jobs_cols, stg_requirements as stg_requirements_cols)
from jobstar.sources import dictionary as dictlib
from jobstar.sources import runlog
from jobstar.sources.raw import (classify_landed, envelope_postings, envelope_status, posting_rows,
                                 raw_snapshot_scan as scan_rows, valid_snapshots)
from jobstar.session import checkpoint_root, fresh_folder, materialize
from jobstar.sources.landing import land_envelopes, read_landed
from jobstar.sources.tables import RawTables, raw_tables, replace_table
from jobstar.streaming import snapshots as streams


# ---------------------------------------------------------------- shared pieces

def _tables(spark: SparkSession, folder: str) -> RawTables:
    return raw_tables(spark, folder)


def _stored(t: RawTables) -> DataFrame:
    return dictlib.read_dictionary(t.spark, t.dictionary_path)


def _batch(t: RawTables) -> StagedBatch:
    """Staging of every valid snapshot, from the tables as they are now."""
    return stage(t, _stored(t))


def _marts(t: RawTables, write: bool = False) -> martlib.Marts:
    """Marts of every valid snapshot, from the tables as they are now. Only those that a job uses are computed."""
    return martlib.build_marts(_batch(t), write)


def _snapshots(t: RawTables) -> DataFrame:
    return valid_snapshots(classify_landed(t.landed_files, t.envelopes))


def _distinct_postings(t: RawTables) -> DataFrame:
    """The postings table with a part file written twice counted once."""
    return t.postings.dropDuplicates(["source_file", "pos"])


def _mark(t: RawTables):
    return runlog.high_water_mark(t.load_runs).scalar()


# ---------------------------------------------------------------- raw layer

def _quarantine(t: RawTables) -> DataFrame:
    """Classify every landed object and write the list of those that never reach staging, in place of the last one."""
    catalog = materialize(classify_landed(t.landed_files, t.envelopes), "landed-objects")
    replace_table(catalog.where("not valid"), quarantine_folder(t.spark))
    return catalog


def quarantine_folder(spark: SparkSession) -> str:
    """The versioned table of quarantined objects and their reasons."""
    return os.path.join(checkpoint_root(spark), "quarantine")


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed object with its kind and, where it is quarantined, the reason."""
    return _quarantine(_tables(spark, folder)).drop("modified_at")


def raw_snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per posting of every valid snapshot; the others go on the quarantine list."""
    t = _tables(spark, folder)
    _quarantine(t)
    return scan_rows(t)


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest valid snapshot by path time (ties: later arrival, then path); fails
    when there is none."""
    top = batchlib.latest_valid_snapshot(_tables(spark, folder))
    if top is None:
        raise RuntimeError("no valid snapshot has landed")
    return top.select("snapshot_path", "snapshot_ts", "layout")


def snapshot_path(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    ts = path_time("path", OBJECT_TIME)
    return (t.landed_files.select("path", ts.alias("snapshot_ts"))
            .withColumn("rebuilt", F.when(F.col("snapshot_ts").isNotNull(), snapshot_prefix("snapshot_ts"))))


def json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    rows = envelope_postings(t.envelopes)
    body = F.to_json(F.struct(*[F.col(f) for f in schemas.POSTING_FIELDS]), {"ignoreNullFields": "false"})
    return rows.select(F.col("source").alias("path"), "pos", body.alias("posting_json"))


def unnest_postings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return envelope_postings(t.envelopes).select(F.col("source").alias("path"), "pos", "id", "name")


def flatten_postings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    flat = keep_first_in_place(flatten_structs(t.postings.drop("posted")), ["source_file", "pos"], "pos", materialize)
    return flat.select("source_file", "pos", F.col("id").alias("job_id"), F.col("name").alias("company_name"),
                       "title", "category", "seniority", "reference", "location_places",
                       "salary_from", "salary_to", "salary_type", "salary_currency", "tiles_values")


def category_filter(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    kept = selection.category_filter(_distinct_postings(t), t.requested_categories)
    return kept.select("source_file", "pos", "id", "category")


def newest_postings(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    t = _tables(spark, folder)
    top = selection.newest_postings(posting_rows(t, distinct=False), n)
    return top.select("rank", "snapshot_ts", "pos", "id", "title")


def snapshot_quota(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return selection.snapshot_quota(posting_rows(t, distinct=False), batchlib.usable_snapshots(t)).select("snapshot_ts", "pos", "id")


def first_city_of_postings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _distinct_postings(t).select("source_file", "pos", first_city("location").alias("city"))


def first_seniority_of_postings(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return _distinct_postings(t).select("source_file", "pos", first_seniority("seniority").alias("seniority"))


def explode_tiles(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    rows = _distinct_postings(t).select("source_file", "pos", F.posexplode("tiles.values").alias("tile_pos", "tile"))
    return rows.select("source_file", "pos", F.col("tile_pos").cast("long"),
                       F.col("tile.type").alias("tile_type"), F.col("tile.value").alias("tile_value"))


def filter_requirement_tiles(spark: SparkSession, folder: str) -> DataFrame:
    tiles = explode_tiles(spark, folder)
    return (tiles.where(F.col("tile_type") == "requirement")
            .select("source_file", "pos", "tile_pos", F.col("tile_value").alias("requirement_name")))


def stamp_batch(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    envelopes = (envelope_status(t.envelopes).where(F.col("reason").isNull())
                 .select(F.col("path").alias("snapshot_path"), path_time("path").alias("scraped_at")))
    folders = (_snapshots(t).where(F.col("layout") == "jsonl")
               .select("snapshot_path", F.col("snapshot_ts").alias("scraped_at")))
    both = envelopes.where(F.col("scraped_at").isNotNull()).unionByName(folders)
    return both.withColumn("scraped_at_text", batch_time_text("scraped_at"))


def dedup_keep_first_job(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    rows = posting_rows(t, distinct=False).select("snapshot_path", "snapshot_ts", "pos", "id", "reference")
    return dedup_keep_first(rows).select("snapshot_ts", "pos", "id", "reference")


# ---------------------------------------------------------------- staging

def stg_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return stg_jobs_cols(_batch(_tables(spark, folder)).jobs)


def stg_requirements(spark: SparkSession, folder: str) -> DataFrame:
    return stg_requirements_cols(_batch(_tables(spark, folder)).req)


def stg_job_requirements_job(spark: SparkSession, folder: str) -> DataFrame:
    return stg_job_requirements(_batch(_tables(spark, folder)).encoded)


def first_mention(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(_tables(spark, folder)).first


def new_requirements(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(_tables(spark, folder))
    return ids.new_names(b.first, b.stored).select("requirement_name", "first_ts")


def assign_sequential_ids(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(_tables(spark, folder)).req.assigned.select("requirement_id", "requirement_name")


def extend_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(_tables(spark, folder))
    return ids.extend_dictionary(b.req.stored, b.req.assigned)


def encode_requirements(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(_tables(spark, folder))
    return b.encoded.select("snapshot_ts", "pos", "tile_pos", "job_id", "requirement_name", "requirement_id")


def dictionary_scan(spark: SparkSession, folder: str) -> DataFrame:
    return dictlib.dictionary_scan(spark, _tables(spark, folder).dictionary_path)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return dictlib.coerce_stored_ids(t.read("requirement_dictionary"))


def max_requirement_id(spark: SparkSession, folder: str) -> DataFrame:
    return dictlib.max_requirement_id(_stored(_tables(spark, folder)))


def latest_job(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _batch(_tables(spark, folder)).jobs.withColumnRenamed("scraped_at", "snapshot_ts")
    return lowest_pos_per_job(jobs).select("snapshot_ts", "job_id", "pos", "listed")


def latest_requirement(spark: SparkSession, folder: str) -> DataFrame:
    b = _batch(_tables(spark, folder))
    rows = b.req.stored.select("requirement_id", "requirement_name", "scraped_at").unionByName(b.req.assigned)
    return latest_by_id(rows, "requirement_id", "scraped_at", "requirement_name")


def collapse_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return star.collapse_pairs(_batch(_tables(spark, folder)).encoded)


# ---------------------------------------------------------------- marts

def _mart(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return _marts(_tables(spark, folder))[name]
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` mart after applying every valid snapshot in time order."
    return job


dim_companies = _mart("dim_companies")
dim_categories = _mart("dim_categories")
dim_seniority = _mart("dim_seniority")
dim_salary_ranges = _mart("dim_salary_ranges")
dim_requirements = _mart("dim_requirements")
fct_jobs = _mart("fct_jobs")
fct_job_requirements = _mart("fct_job_requirements")


def surrogate_key_of_salaries(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    parts = t.postings.select(F.col("salary.from").alias("salary_from"), F.col("salary.to").alias("salary_to"),
                              F.col("salary.type").alias("salary_type"),
                              F.col("salary.currency").alias("salary_currency")).distinct()
    key = surrogate_key([(F.col("salary_from"), True), (F.col("salary_to"), True),
                         (F.col("salary_type"), False), (F.col("salary_currency"), False)])
    return parts.withColumn("key", key)


def last_seen_by_key(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _batch(_tables(spark, folder)).jobs
    parts = [martlib.last_seen(jobs, [c]).select(F.lit(c).alias("attribute"), F.col(c).alias("value"),
                                                   F.col("scraped_at").alias("last_seen"))
             for c in ["company_name", "category", "seniority"]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def last_seen_by_salary(spark: SparkSession, folder: str) -> DataFrame:
    jobs = _batch(_tables(spark, folder)).jobs
    return martlib.last_seen(jobs, martlib.SALARY_PARTS).withColumnRenamed("scraped_at", "last_seen")


def _lookup(kind: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        b = _batch(_tables(spark, folder))
        m, jobs = martlib.build_marts(b), b.jobs
        if kind == "company":
            return star.lookup_company(jobs, m["dim_companies"]).select("scraped_at", "pos", "company_name", "company_id")
        if kind == "category":
            return star.lookup_category(jobs, m["dim_categories"]).select("scraped_at", "pos", "category", "category_id")
        if kind == "seniority":
            return star.lookup_seniority(jobs, m["dim_seniority"]).select("scraped_at", "pos", "seniority", "seniority_id")
        return star.lookup_salary(jobs, m["dim_salary_ranges"]).select("scraped_at", "pos", "salary_id")
    job.__name__ = f"lookup_{kind}"
    job.__doc__ = f"Attach the {kind} key to every staged job by exact match."
    return job


lookup_company = _lookup("company")
lookup_category = _lookup("category")
lookup_seniority = _lookup("seniority")
lookup_salary = _lookup("salary")


# ---------------------------------------------------------------- quality

def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_report(_marts(_tables(spark, folder)))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_report(_marts(_tables(spark, folder))).where(F.col("null_rows") > 0)


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_report(_marts(_tables(spark, folder))).select("value", "rows")


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    return quality.relationships_report(_marts(_tables(spark, folder), write=True))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_combination_report(_marts(_tables(spark, folder)))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.quality_report(_marts(_tables(spark, folder), write=True))


# ---------------------------------------------------------------- run log

def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.high_water_mark(_tables(spark, folder).load_runs)


def load_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    return runlog.load_run_audit(_tables(spark, folder).load_runs)


def high_water_filter(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    jobs = _batch(t).jobs
    return (jobs.where(F.col("scraped_at") > _mark(t))
            .select(F.col("scraped_at").alias("snapshot_ts"), "pos", "job_id"))


def resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Valid snapshots newer than the committed mark, in time order, with their attempts."""
    t = _tables(spark, folder)
    pending = _snapshots(t).where(F.col("snapshot_ts") > _mark(t))
    runs = runlog.attempts_by_path(t.load_runs)
    # One row per pending snapshot; the numbering runs over that short list.
    seq = F.row_number().over(Window.orderBy("snapshot_ts", "snapshot_path")).cast("long")
    return (pending.join(runs, "snapshot_path", "left")
            .select(seq.alias("seq"), "snapshot_path", "snapshot_ts",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"), "last_status"))


def merge_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs of snapshots after the mark upserted into the job state up to the mark."""
    t = _tables(spark, folder)
    jobs = _batch(t).jobs
    mark = _mark(t)
    rows = jobs.select("job_id", "scraped_at", "snapshot_path", "pos")
    target = latest_per_job(rows.where(F.col("scraped_at") <= mark))
    delta = latest_per_job(rows.where(F.col("scraped_at") > mark))
    return refreshlib.publish_merge(spark, target.select("job_id", "scraped_at"), delta.select("job_id", "scraped_at"),
                         ["job_id"], "merge_upsert")


def merge_upsert_composite(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    b = _batch(t)
    mark = _mark(t)
    pairs = b.encoded.select("job_id", "requirement_id", F.col("snapshot_ts").alias("scraped_at"))

    def distinct_pairs(df: DataFrame) -> DataFrame:
        return df.groupBy("job_id", "requirement_id").agg(F.max("scraped_at").alias("scraped_at"))

    target = distinct_pairs(pairs.where(F.col("scraped_at") <= mark))
    delta = distinct_pairs(pairs.where(F.col("scraped_at") > mark))
    return refreshlib.publish_merge(spark, target, delta, ["job_id", "requirement_id"], "merge_upsert_composite")


# ---------------------------------------------------------------- reports

def top_requirements(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_requirements(_marts(_tables(spark, folder)), k)


def requirements_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.requirements_per_category(_marts(_tables(spark, folder)))


def salary_by_category_seniority(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_by_category_seniority(_marts(_tables(spark, folder)))


def salary_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return reports.salary_percentiles_approx(_marts(_tables(spark, folder)))


def company_hiring_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.company_hiring_activity(_marts(_tables(spark, folder)))


def city_demand(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_demand(_marts(_tables(spark, folder)))


def repost_detection(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repost_detection(_marts(_tables(spark, folder)))


def requirement_cooccurrence(spark: SparkSession, folder: str, min_jobs: int = 1) -> DataFrame:
    return reports.requirement_cooccurrence(_marts(_tables(spark, folder)), min_jobs)


def requirement_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return reports.requirement_name_variants(_marts(_tables(spark, folder)))


def posting_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.posting_lifetime(_batch(t).jobs, _snapshots(t))


def job_churn_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.job_churn_per_snapshot(_batch(t).jobs, _snapshots(t))


def requirement_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.requirement_trend(_batch(_tables(spark, folder)).encoded)


def landing_latency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.landing_latency(_snapshots(_tables(spark, folder)))


def distinct_companies_approx(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.distinct_companies_approx(_batch(t).jobs, _snapshots(t))


def requirement_heavy_hitters(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    b = _batch(_tables(spark, folder))
    return reports.requirement_heavy_hitters(b.mentions, share)




# ---------------------------------------------------------------- refresh

def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the seven marts after refreshing a new warehouse from every valid
    snapshot (staged first, dimensions before the fact, published together)."""
    return refreshlib.refresh_into_fresh_warehouse(_tables(spark, folder)).counts


def backfill_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Add every valid snapshot that the loader skipped, failed on or never reached to marts that
    hold the committed ones; return the jobs that are new or have a newer state."""
    t = _tables(spark, folder)
    warehouse = fresh_folder(spark, "backfill")
    committed = t.load_runs.where("status = 'committed'").select("snapshot_path").distinct()
    before = refreshlib.refresh_marts(t, warehouse, _snapshots(t).join(committed, "snapshot_path", "left_semi")).published
    after = refreshlib.refresh_marts(t, warehouse, late=True).published
    return refreshlib.job_changes(before, after)


# ---------------------------------------------------------------- staging tables and landing

def stage_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the newest valid snapshot into the staging tables under the shared folder."""
    return batchlib.stage_batch(_tables(spark, folder), batchlib.staging_dir(spark))


def staging_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staged jobs table with the newest valid snapshot's jobs; read back."""
    return batchlib.overwrite_latest_jobs(_tables(spark, folder), os.path.join(batchlib.staging_dir(spark), "stg_jobs"))


def land_raw_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each valid envelope as a JSON Lines folder with positions; read back."""
    root = os.path.join(checkpoint_root(spark), "landing")
    version, folders = land_envelopes(_tables(spark, folder).envelopes, root)
    return read_landed(spark, version, folders).select("snapshot", "pos", "id", "name", "title", "reference")


# ---------------------------------------------------------------- streams

def _listing_glob(folder: str) -> str:
    return f"{folder.rstrip('/')}/landed_files*.parquet"


def incremental_snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the snapshot stream over the bucket listing into its warehouse; return the status of
    every arrival so far (``applied`` or ``skipped``). A second call applies only what landed since."""
    base = streams.progress_folder(_tables(spark, folder), "snapshots")
    warehouse = os.path.join(base, "warehouse")
    streams.run_snapshot_stream(_tables(spark, folder), _listing_glob(folder), warehouse,
                                os.path.join(base, "checkpoint"))
    return streams.stream_statuses(spark, warehouse)


def stream_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs per snapshot and category of all JSON Lines folders so far; a second call counts only new ones."""
    base = streams.progress_folder(_tables(spark, folder), "categories")
    sink = os.path.join(base, "counts")
    streams.run_category_counts(_tables(spark, folder), _listing_glob(folder), sink, os.path.join(base, "checkpoint"))
    return streams.category_counts(spark, sink)


def stream_new_requirements(spark: SparkSession, folder: str) -> DataFrame:
    """Requirement names never seen before, of all arrivals so far; a second call reports only on new ones."""
    t = _tables(spark, folder)
    base = streams.progress_folder(t, "requirements")
    sink = os.path.join(base, "alerts")
    streams.run_new_requirement_alerts(t, _listing_glob(folder), _stored(t), sink, os.path.join(base, "checkpoint"))
    return streams.new_requirement_alerts(spark, sink)


# ---------------------------------------------------------------- similarity, graph and models

def near_duplicate_postings(spark: SparkSession, folder: str) -> DataFrame:
    return similarity.near_duplicate_postings(_marts(_tables(spark, folder)))


def skill_clusters(spark: SparkSession, folder: str, min_jobs: int = 20) -> DataFrame:
    return graph.skill_clusters(_marts(_tables(spark, folder)), min_jobs)


def category_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from jobstar.plans.models import category_classifier as run
    t = _tables(spark, folder)
    return run(_marts(t), t.requested_categories)


def salary_model(spark: SparkSession, folder: str) -> DataFrame:
    from jobstar.plans.models import salary_model as run
    return run(_marts(_tables(spark, folder)))


def salary_model_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the salary estimates per category, beside a naive estimate."""
    from jobstar.plans.models import salary_model_accuracy as run
    return run(salary_model(spark, folder))


# ---------------------------------------------------------------- history and pay

def job_report_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flat table of all jobs for the report tool, in place of the previous one; read back."""
    t = _tables(spark, folder)
    return replace_table(reports.job_report_table(_marts(t), t.requested_categories), os.path.join(checkpoint_root(spark), "job-report"))


def job_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every job over all valid snapshots."""
    jobs = _batch(_tables(spark, folder)).jobs.where(F.col("job_id").isNotNull()).drop("requirements")
    # Both steps need the listings of a job together, so they are shuffled once.
    return reports.job_history(keep_first(jobs.repartition("job_id"), ["snapshot_path", "job_id"], ["pos"]))


def requirement_pay(spark: SparkSession, folder: str) -> DataFrame:
    """How far jobs asking for each requirement pay above or below comparable jobs."""
    return reports.requirement_pay(_marts(_tables(spark, folder)))


def time_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How long jobs of each category stay listed, counting those still open properly."""
    return reports.time_to_fill(_batch(_tables(spark, folder)).jobs)


def salary_index(spark: SparkSession, folder: str) -> DataFrame:
    """Whether salaries rise: a monthly index per currency that compares like with like."""
    return reports.salary_index(_batch(_tables(spark, folder)).jobs)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every landed posting, snapshot by snapshot."""
    t = _tables(spark, folder)
    return reconciliation.load_reconciliation(t, _snapshots(t), _batch(t).jobs)
