"""Each job against the DuckDB SQL that states what it returns."""

from __future__ import annotations

import os

import pytest

from jobstar.plans import duckdb_sql, jobs

from tests.compare import diff, duck_connection, duck_rows, spark_rows

JOBS = {
    "validate_snapshots": jobs.validate_snapshots,
    "stg_jobs": jobs.stg_jobs,
    "stg_requirements": jobs.stg_requirements,
    "stg_job_requirements": jobs.stg_job_requirements_job,
    "first_mention": jobs.first_mention,
    "new_requirements": jobs.new_requirements,
    "assign_sequential_ids": jobs.assign_sequential_ids,
    "extend_dictionary": jobs.extend_dictionary,
    "encode_requirements": jobs.encode_requirements,
    "dim_companies": jobs.dim_companies,
    "dim_categories": jobs.dim_categories,
    "dim_seniority": jobs.dim_seniority,
    "dim_salary_ranges": jobs.dim_salary_ranges,
    "dim_requirements": jobs.dim_requirements,
    "fct_jobs": jobs.fct_jobs,
    "fct_job_requirements": jobs.fct_job_requirements,
    "top_requirements": jobs.top_requirements,
    "load_run_audit": jobs.load_run_audit,
    "high_water_mark": jobs.high_water_mark,
    "coerce_numeric": jobs.coerce_numeric,
    "dictionary_scan": jobs.dictionary_scan,
    "max_requirement_id": jobs.max_requirement_id,
    "company_hiring_activity": jobs.company_hiring_activity,
    "posting_lifetime": jobs.posting_lifetime,
    "repost_detection": jobs.repost_detection,
    "requirement_trend": jobs.requirement_trend,
    "collapse_pairs": jobs.collapse_pairs,
    "latest_job": jobs.latest_job,
    "salary_by_category_seniority": jobs.salary_by_category_seniority,
    "requirement_cooccurrence": jobs.requirement_cooccurrence,
    "category_filter": jobs.category_filter,
    "first_city": jobs.first_city_of_postings,
    "first_seniority": jobs.first_seniority_of_postings,
    "explode_tiles": jobs.explode_tiles,
    "snapshot_path": jobs.snapshot_path,
    "landing_latency": jobs.landing_latency,
    "unnest_postings": jobs.unnest_postings,
    "newest_postings": jobs.newest_postings,
    "snapshot_quota": jobs.snapshot_quota,
    "dedup_keep_first": jobs.dedup_keep_first_job,
    "last_seen_by_key": jobs.last_seen_by_key,
    "last_seen_by_salary": jobs.last_seen_by_salary,
    "surrogate_key": jobs.surrogate_key_of_salaries,
    "lookup_company": jobs.lookup_company,
    "lookup_category": jobs.lookup_category,
    "lookup_seniority": jobs.lookup_seniority,
    "lookup_salary": jobs.lookup_salary,
    "city_demand": jobs.city_demand,
    "high_water_filter": jobs.high_water_filter,
    "stamp_batch": jobs.stamp_batch,
}
DIRTY_SUBSET = ["validate_snapshots", "stg_jobs", "stg_requirements", "stg_job_requirements", "dim_salary_ranges",
                "fct_jobs", "fct_job_requirements", "top_requirements"]


def test_every_reference_query_has_a_job():
    assert set(duckdb_sql.all_queries()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_small_scale(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    con = duck_connection(folder)
    got, want = spark_rows(JOBS[name](spark, folder)), duck_rows(con, duckdb_sql.query(name))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", DIRTY_SUBSET)
def test_dirty_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no dirty copy of the tables next to the scale folders")
    con = duck_connection(folder)
    got, want = spark_rows(JOBS[name](spark, folder)), duck_rows(con, duckdb_sql.query(name))
    assert got == want, diff(got, want)
