"""The two-snapshot worked example: staging, ids, marts and the quality suite."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobstar.plans import jobs
from jobstar.plans.marts import build_marts
from jobstar.plans.staging import stage
from jobstar.sources.dictionary import read_dictionary
from jobstar.sources.tables import raw_tables

from tests import builders

A = dt.datetime(2024, 11, 5, 6, 0)
B = dt.datetime(2024, 11, 6, 6, 0)


@pytest.fixture(scope="module")
def golden_folder(spark, tmp_path_factory):
    return builders.golden(spark, str(tmp_path_factory.mktemp("golden") / "raw"))


@pytest.fixture(scope="module")
def golden_marts(spark, golden_folder):
    t = raw_tables(spark, golden_folder)
    batch = stage(t, read_dictionary(spark, t.dictionary_path))
    return batch, build_marts(batch)


def test_staged_jobs_keep_first_per_reference(golden_marts):
    batch, _ = golden_marts
    rows = sorted((r.scraped_at, r.pos, r.job_id) for r in batch.jobs.collect())
    assert rows == [(A, 0, "j1"), (A, 2, "j3"), (A, 3, "j4"), (B, 0, "j1"), (B, 1, "j6"), (B, 2, "j6")]


def test_first_city_and_seniority(golden_marts):
    batch, _ = golden_marts
    by_pos = {(r.scraped_at, r.pos): r for r in batch.jobs.collect()}
    assert by_pos[(A, 0)].city == "Warsaw" and by_pos[(A, 0)].seniority == "Senior"
    assert by_pos[(A, 2)].city is None and by_pos[(A, 2)].seniority is None


def test_ids_follow_first_mention_and_restart_at_one_without_dictionary(golden_marts):
    batch, _ = golden_marts
    got = sorted((r.requirement_id, r.requirement_name) for r in batch.req.assigned.collect())
    assert got == [(1, "Python"), (2, "SQL"), (3, "python"), (4, "Spark"), (5, "AWS"), (6, "Go")]


def test_mentions_are_a_multiset(golden_marts):
    batch, _ = golden_marts
    a = sorted((r.job_id, r.requirement_id) for r in batch.encoded.where(F.col("snapshot_ts") == A).collect())
    assert a == [("j1", 1), ("j1", 2), ("j3", 2), ("j3", 2), ("j3", 3)]


def test_mart_sizes(golden_marts):
    _, marts = golden_marts
    sizes = {k: v.count() for k, v in marts.items()}
    assert sizes == {"dim_companies": 3, "dim_categories": 4, "dim_seniority": 4, "dim_salary_ranges": 5,
                     "dim_requirements": 6, "fct_jobs": 4, "fct_job_requirements": 8}


def test_dimension_times_are_last_seen_and_requirements_first_seen(golden_marts):
    _, marts = golden_marts
    companies = {r.company_name: r.scraped_at for r in marts["dim_companies"].collect()}
    assert companies == {"Acme": B, "Beta": B, "Gamma": A}
    reqs = {r.requirement_name: r.scraped_at for r in marts["dim_requirements"].collect()}
    assert reqs["Python"] == A


def test_fact_keys(golden_marts):
    _, marts = golden_marts
    fact = {r.job_id: r for r in marts["fct_jobs"].collect()}
    assert fact["j1"].title == "Lead Data Engineer" and fact["j1"].scraped_at == B
    assert fact["j6"].title == "SRE"
    assert fact["j3"].salary_id is None and fact["j4"].salary_id is None
    assert fact["j3"].seniority_id is None and fact["j3"].city is None
    assert fact["j1"].company_id == "79d894520f4f94c267986a819e110bec"
    assert all(r.row_num == 1 for r in fact.values())


def test_bridge_keeps_dropped_pairs_with_old_time(golden_marts):
    _, marts = golden_marts
    pairs = {(r.job_id, r.requirement_id): r.scraped_at for r in marts["fct_job_requirements"].collect()}
    assert pairs[("j1", 2)] == A
    assert pairs[("j1", 1)] == B


def test_surrogate_key_vectors(spark):
    from jobstar.functions.keys import surrogate_key
    df = spark.createDataFrame([(15000.0, 20000.0, "b2b", "PLN", None)],
                               "a double, b double, c string, d string, n string")
    row = df.select(
        surrogate_key([(F.col("a"), True), (F.col("b"), True), (F.col("c"), False), (F.col("d"), False)]).alias("k4"),
        surrogate_key([(F.col("n"), False)]).alias("k0")).first()
    assert row.k4 == "9b2a4cdd21b54ba415453a9ec4ec0843"
    assert row.k0 == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_quality_report_finds_the_three_planted_faults(golden_marts):
    from jobstar.operators.quality import quality_report
    _, marts = golden_marts
    rows = quality_report(marts).collect()
    assert len(rows) == 28
    failing = sorted((r.table_name, r.column_name, r.check_name, r.failures) for r in rows if r.failures)
    assert failing == [("dim_salary_ranges", "salary_currency", "accepted_values", 1),
                       ("dim_seniority", "seniority_level", "not_null", 1),
                       ("fct_jobs", "city", "not_null", 1)]


def test_dictionary_ids_continue_after_the_stored_maximum(spark, scratch):
    folder = builders.write_raw(
        spark, f"{scratch}/raw",
        [(builders.PATH_A, builders.envelope([builders.posting("j1", "Acme", "T", "data", [], "R1", [], None,
                                                               ["Known", "Fresh"])]),
          dt.datetime(2024, 11, 5, 6, 1))],
        dictionary=[("1", "Known", dt.datetime(2024, 1, 1)), ("7.0", "Other", dt.datetime(2024, 1, 2)),
                    (" x", "Bad", dt.datetime(2024, 1, 3))])
    got = {r.requirement_name: r.requirement_id for r in jobs.assign_sequential_ids(spark, folder).collect()}
    assert got == {"Fresh": 8}
    ids = {r.raw_id: r.requirement_id for r in jobs.coerce_numeric(spark, folder).collect()}
    assert ids == {"1": 1, "7.0": 7, " x": None}


def test_unreadable_dictionary_fails_instead_of_restarting(spark, scratch):
    folder = builders.golden(spark, f"{scratch}/raw", "A")
    bad = f"{folder}/requirement_dictionary.parquet"
    import os
    os.makedirs(bad)
    with open(f"{bad}/part-0.parquet", "wb") as fh:
        fh.write(b"not parquet")  # deliberately corrupted file, made up for the test
    with pytest.raises(Exception):
        jobs.stg_requirements(spark, folder).collect()
