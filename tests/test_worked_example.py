"""Jobs over the two snapshots of the worked example, with every expected row written out."""

from __future__ import annotations

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from jobstar.plans import jobs
from jobstar.plans.similarity import near_duplicate_postings

from tests import builders

A, B = dt.datetime(2024, 11, 5, 6), dt.datetime(2024, 11, 6, 6)
#: Ids in order of first mention: Python 1, SQL 2, python 3, Spark 4, AWS 5, Go 6.
EXPECTED = {
    "requirements_per_category": [
        ("backend", 2, "SQL", 1, 1.0), ("backend", 3, "python", 1, 1.0), ("data", 1, "Python", 1, 1.0), ("data", 2, "SQL", 1, 1.0),
        ("data", 4, "Spark", 1, 1.0), ("devops", 4, "Spark", 1, 1.0), ("devops", 5, "AWS", 1, 1.0), ("devops", 6, "Go", 1, 1.0)],
    "job_churn_per_snapshot": [(A, 3, 3, 0, 0), (B, 2, 1, 2, 1)],
    "resume_after_stop": [(2, builders.PATH_B, B, 2, "failed")],
    "merge_upsert": [("j1", B, "delta"), ("j3", A, "target"), ("j4", A, "target"), ("j6", B, "delta")],
    "merge_upsert_composite": [
        ("j1", 1, B, "delta"), ("j1", 2, A, "target"), ("j1", 4, B, "delta"), ("j3", 2, A, "target"), ("j3", 3, A, "target"),
        ("j6", 4, B, "delta"), ("j6", 5, B, "delta"), ("j6", 6, B, "delta")],
    "latest_requirement": [(1, "Python", A), (2, "SQL", A), (3, "python", A), (4, "Spark", B), (5, "AWS", B), (6, "Go", B)],
    "salary_percentiles_approx": [("data", "PLN", 1, 18000.0, 18000.0, 18000.0), ("devops", "GBP", 1, 4000.0, 4000.0, 4000.0)],
    "distinct_companies_approx": [(A, 3), (B, 2)],
    "requirement_heavy_hitters": [("AWS", 1), ("Go", 1), ("Python", 2), ("SQL", 3), ("Spark", 2), ("python", 1)],
    "requirement_name_variants": [("python", ["Python", "python"], [1, 3])],
    "stage_batch": [("stg_job_requirements", 5, B), ("stg_jobs", 3, B), ("stg_requirements", 3, B)],
    "staging_overwrite": [
        ("j1", "Acme", "Lead Data Engineer", "data", "Senior", "R1", 18000.0, 24000.0, "b2b", "PLN", "Warsaw", B, 0),
        ("j6", "Beta", "SRE", "devops", "Mid", "R2", 4000.0, 5000.0, "b2b", "GBP", "Poznań", B, 1),
        ("j6", "Beta", "SRE II", "devops", "Mid", "R3", 4000.0, 5000.0, "b2b", "GBP", "Poznań", B, 2)],
    "latest_snapshot": [(builders.PATH_B, B, "envelope")],
    "stream_category_counts": [],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Rows of every job. The loader committed the first snapshot and failed twice on the second."""
    folder = builders.golden(spark, str(tmp_path_factory.mktemp("example") / "raw"), "AB")
    time = F.col("at").cast("timestamp_ntz")
    (spark.createDataFrame([(1, builders.PATH_A, str(A), "committed"), (2, builders.PATH_B, str(B), "failed"), (3, builders.PATH_B, "2024-11-06 07:00:00", "failed")],
                           "run_id long, snapshot_path string, at string, status string")
     .select("run_id", "snapshot_path", time.alias("started_at"), time.alias("finished_at"), "status", F.lit(None).cast("string").alias("error"))
     .write.mode("append").parquet(f"{folder}/load_runs.parquet"))
    rows = lambda name: sorted((tuple(r) for r in getattr(jobs, name)(spark, folder).collect()), key=str)
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(EXPECTED, pool.map(rows, EXPECTED)))


@pytest.mark.parametrize("name", EXPECTED)
def test_rows(results, name):
    expected = EXPECTED[name]
    if name == "resume_after_stop":
        expected = [(1, *row[1:]) for row in expected]
    assert results[name] == sorted(expected, key=str)


def test_flattened_fields_and_tiles(spark, scratch):
    source = "raw/job_postings/2025/01/02/06_00_00/part-0.json"
    posting = builders.posting("j1", "Acme", "Dev", "data", ["Mid"], "R1", ["Łódź", "Remote"], (1.0, 2.0, "b2b", "PLN"),
                               ["SQL", {"type": "category", "value": "SQL"}, {"type": "Requirement", "value": "x"}, {"type": "requirement", "value": None}])
    copies = [{"source_file": source, "pos": 0, **posting}] * 2
    folder = builders.write_raw(spark, f"{scratch}/raw", [], jsonl=copies + [{"source_file": source, "pos": 1}])
    flat = {r.pos: r for r in jobs.flatten_postings(spark, folder).collect()}
    assert len(flat) == 2 and tuple(flat[1])[2:] == (None,) * 12
    assert tuple(flat[0])[:8] == (source, 0, "j1", "Acme", "Dev", "data", ["Mid"], "R1")
    assert [p.city for p in flat[0].location_places] == ["Łódź", "Remote"] and tuple(flat[0])[9:13] == (1.0, 2.0, "b2b", "PLN")
    tiles = sorted(tuple(r) for r in jobs.filter_requirement_tiles(spark, folder).collect())
    assert tiles == [(source, 0, 0, "SQL"), (source, 0, 3, None)]


def test_counts_of_completed_folders(spark, scratch):
    """Copies count once, one posting per reference stays, and a folder without its marker waits."""
    done, waits = "raw/job_postings/2025/01/02/06_00_00", "raw/job_postings/2025/01/03/06_00_00"
    rows = [(0, "data", "R1"), (0, "data", "R1"), (1, "devops", "R1"), (2, None, None), (3, "data", None), (4, "data", "R2")]
    jsonl = [{"source_file": f"{folder}/part-0.json", "pos": pos, "category": category, "reference": ref} for folder in (done, waits) for pos, category, ref in rows]
    raw = builders.write_raw(spark, f"{scratch}/raw", [], jsonl=jsonl, extra_objects=[(f"{done}/_SUCCESS", dt.datetime(2025, 1, 2, 7), 0)])
    got = {(r.snapshot_ts, r.category, r.jobs) for r in jobs.stream_category_counts(spark, raw).collect()}
    assert got == {(dt.datetime(2025, 1, 2, 6), "data", 2), (dt.datetime(2025, 1, 2, 6), None, 1)}


def test_near_duplicates_against_all_pairs(spark):
    """Jobs of two companies with many equal and many nearly equal sets of requirements."""
    rng = random.Random(3)
    facts, bridge, sets = [], [], {}
    for i in range(120):
        base = rng.choice([range(8), range(20, 32), range(5, 14), range(2)])
        sets[f"j{i:03}"] = (company := f"c{i % 2}", frozenset(rng.sample(list(base), max(2, len(base) - rng.choice([0, 0, 1, 3])))))
        facts.append((f"j{i:03}", company))
        bridge += [(f"j{i:03}", r) for r in sets[f"j{i:03}"][1]] + [(f"j{i:03}", None)]
    marts = {"fct_jobs": spark.createDataFrame(facts, "job_id string, company_id string"),
             "fct_job_requirements": spark.createDataFrame(bridge, "job_id string, requirement_id long")}
    want = {(a, b): round(len(x & y) / len(x | y), 9) for a, (c, x) in sets.items() for b, (d, y) in sets.items()
            if a < b and c == d and min(len(x), len(y)) >= 3 and len(x & y) >= 0.8 * len(x | y)}
    got = near_duplicate_postings(marts).collect()
    assert len(got) == len(want) and {(r.job_a, r.job_b): round(r.similarity, 9) for r in got} == want


def test_models_and_clusters_on_a_small_table(spark, data_dir):
    """A requirement is in one cluster of at least two; held-out jobs are told apart better than by the most common category."""
    folder = f"{data_dir}/sf0.001"
    clusters = jobs.skill_clusters(spark, folder).collect()
    sizes: dict[int, int] = {}
    for r in clusters:
        sizes[r.cluster_id] = sizes.get(r.cluster_id, 0) + 1
    assert clusters and all(sizes[r.cluster_id] == r.cluster_size >= 2 for r in clusters) and len({r.requirement_id for r in clusters}) == len(clusters)
    requested = {r.category for r in spark.read.parquet(f"{folder}/requested_categories.parquet").collect()}
    names = {r.category_id: r.category_name for r in jobs.dim_categories(spark, folder).collect()}
    category = {r.job_id: names.get(r.category_id) for r in jobs.fct_jobs(spark, folder).collect()}
    predicted = jobs.category_classifier(spark, folder).collect()
    assert predicted and all(r.labelled == (category[r.job_id] in requested) and r.predicted in requested for r in predicted)
    held_out = [r for r in predicted if r.holdout]
    most = max(sum(category[r.job_id] == name for r in held_out) for name in requested)
    assert sum(category[r.job_id] == r.predicted for r in held_out) > most
