"""Reports on small inputs, with the expected rows written out. All jobs are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from jobstar.plans import jobs, reports
from tests.builders import PATH_A, PATH_B, SNAPSHOT_A, SNAPSHOT_B, write_raw

A, B = dt.datetime(2024, 11, 5, 6), dt.datetime(2024, 11, 6, 6)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    raw = str(tmp_path_factory.mktemp("raw") / "layer")
    bodies = [(PATH_B, json.dumps({"postings": SNAPSHOT_B}), B), (PATH_A, json.dumps({"postings": SNAPSHOT_A}), B)]
    write_raw(spark, raw, bodies)
    categories = [("data", "Data"), ("devops", "Operations")]
    spark.createDataFrame(categories, "category string, label string").write.mode("ignore").parquet(f"{raw}/requested_categories.parquet")
    return raw


def test_history(spark, folder):
    got = {(r.job_id, r.version): (r.valid_from, r.valid_to, r.last_seen, r.title) for r in jobs.job_history(spark, folder).collect()}
    assert got[("j1", 1)] == (A, B, A, "Data Engineer")
    assert got[("j1", 2)] == (B, None, B, "Lead Data Engineer")
    assert got[("j6", 1)] == (B, None, B, "SRE")
    assert {key for key, value in got.items() if value[1] is None} == {(r.job_id, 2 if r.job_id == "j1" else 1) for r in jobs.fct_jobs(spark, folder).collect()}


def test_report_table(spark, folder):
    rows = jobs.job_report_table(spark, folder).collect()
    assert len(rows) == jobs.fct_jobs(spark, folder).count()
    first = next(r for r in rows if r.job_id == "j1")
    assert (first.company_name, first.category_label, first.seniority_level, first.salary_from) == ("Acme", "Data", "Senior", 18000)
    assert first.requirements == ["Python", "SQL", "Spark"]
    assert next(r for r in rows if r.job_id == "j4").requirements == []


def test_pay(spark):
    facts = [("a", 1, "s1"), ("b", 1, "s2"), ("c", 1, "s3"), ("d", 2, "s4"), ("e", 1, None), (None, 1, "s3")]
    salaries = [("s1", 100.0, "b2b", "PLN"), ("s2", 200.0, "b2b", "PLN"), ("s3", 300.0, "b2b", "PLN"), ("s4", 9.0, None, "EUR")]
    marts = {
        "fct_jobs": spark.createDataFrame([(*f, None) for f in facts], "job_id string, category_id int, salary_id string, seniority_id string"),
        "dim_salary_ranges": spark.createDataFrame([(*s, None) for s in salaries], "salary_id string, salary_from double, salary_type string, "
                                                   "salary_currency string, scraped_at timestamp_ntz"),
        "dim_requirements": spark.createDataFrame([(1, "SQL"), (1, "Sql"), (2, None)], "requirement_id long, requirement_name string"),
        "fct_job_requirements": spark.createDataFrame([("a", 1), ("a", 1), ("c", 1), ("d", 1), ("c", 2), ("e", 2), ("b", None)],
                                                      "job_id string, requirement_id long"),
    }
    got = {tuple(row) for row in reports.requirement_pay(marts).collect()}
    assert got == {(1, "SQL", 3, 1.0), (2, None, 1, 1.5)}
