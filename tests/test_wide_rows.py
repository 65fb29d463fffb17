"""Large tables: whole postings are neither sorted nor sent around to choose the rows that stay."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from jobstar.operators import dedup, ids
from jobstar.plans import jobs, models, reports, similarity, staging
from jobstar.session import materialize
from tests.builders import golden


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_first_row_per_key_in_place(spark):
    rng = random.Random(5)
    made = [(rng.choice("abc"), rng.choice([None, *range(400)]), i, f"row {i}") for i in range(3000)]
    rows = spark.createDataFrame(made * 2, "snapshot string, ref int, pos long, title string").repartition(5)
    plans = []

    def write(df, name):
        plans.append(plan_of(df))
        return materialize(df, name)

    got = dedup.keep_first_in_place(rows, ["snapshot", "ref"], "pos", write)
    want = {}
    for row in made:
        want.setdefault(row[:2], row)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want.values()))
    assert "title" not in plans[1] and "Exchange" in plans[1]


def test_staging_sorts_no_whole_postings(spark, scratch, monkeypatch):
    plans = []
    monkeypatch.setattr(staging, "materialize", lambda df, name: plans.append(plan_of(df)) or materialize(df, name))
    staged = jobs.stg_jobs(spark, golden(spark, scratch))
    plans.append(plan_of(staged))
    assert not [line for plan in plans for line in plan.split("\n") if "Aggregate" in line and "title" in line]


def test_models_compute_features_once(spark, scratch, monkeypatch):
    calls = []
    monkeypatch.setattr(models, "materialize", lambda df, name: calls.append(name) or materialize(df, name))
    estimates = jobs.salary_model(spark, golden(spark, scratch))
    plan = estimates._jdf.queryExecution().optimizedPlan().toString()
    assert calls == ["job-features"] and "Join" not in plan
    assert estimates.where(F.col("predicted_from").isNull()).isEmpty()


def test_min_hashes_need_no_shuffle(spark):
    sets = spark.createDataFrame([("a", "x", [1, 2, 3]), ("b", "x", [1, 2, 3]), ("c", "x", [4, 5, 6])], "job_id string, company_id string, reqs array<long>")
    bands = similarity.minhash_bands(sets)
    assert "Exchange" not in plan_of(bands)
    found = {job: {(r.band, r.bucket) for r in bands.collect() if r.job_id == job} for job in "abc"}
    assert found["a"] == found["b"] and len(found["a"]) == similarity.BANDS and not found["a"] & found["c"]


def test_history_shuffles_listings_once(spark, scratch):
    assert plan_of(jobs.job_history(spark, golden(spark, scratch))).count("Exchange hashpartitioning") == 1


def test_churn_joins_no_listings(spark):
    listings = [("a", 1, "x"), ("b", 1, "x"), ("a", 2, "y"), ("c", 2, "x"), ("b", 3, "z"), ("c", 3, "x")]
    staged = spark.createDataFrame(listings, "job_id string, day int, title string").selectExpr(
        "job_id", "make_timestamp_ntz(2024, 1, day, 0, 0, 0) scraped_at", "1L pos", "title", "1D salary_from", "2D salary_to", "'b2b' salary_type", "'PLN' salary_currency")
    churn = reports.job_churn_per_snapshot(staged, staged.selectExpr("scraped_at snapshot_ts").distinct())
    assert not [line for line in plan_of(churn).split("\n") if "Join" in line and "job_id" in line]
    assert [tuple(r)[1:] for r in churn.orderBy("snapshot_ts").collect()] == [(2, 2, 0, 0), (2, 1, 1, 1), (2, 0, 1, 0)]


def test_flat_postings_are_not_sorted(spark, scratch):
    plan = plan_of(jobs.flatten_postings(spark, golden(spark, scratch)))
    assert not [line for line in plan.split("\n") if "Aggregate" in line and "title" in line]


def test_trend_deals_mentions_by_posting(spark):
    encoded = spark.createDataFrame([("p", 1, 7), ("p", 1, 7), ("p", 2, 7)], "snapshot_path string, pos long, requirement_id long").selectExpr("*", "timestamp_ntz'2024-01-01' snapshot_ts")
    trend = reports.requirement_trend(encoded)
    assert re.search(r"hashpartitioning\(snapshot_path#\d+, pos#\d+L, ", plan_of(trend)) and trend.first().jobs == 2


def test_keys_are_computed_for_latest_jobs_only(spark, scratch):
    plan = plan_of(jobs.fct_jobs(spark, golden(spark, scratch)))
    assert "Aggregate" in plan and not [line for line in plan.split("\n") if "Aggregate" in line and "company_id" in line]


def test_first_mentions_sort_no_mentions(spark):
    rng = random.Random(7)
    made = [(rng.choice([None, "SQL", "Git", *map(str, range(40))]), f"2024-01-0{rng.randint(1, 3)} 06:00:00", rng.choice([None, *range(50)]), rng.randrange(9))
            for _ in range(2000)]
    mentions = (spark.createDataFrame(made, "requirement_name string, at string, pos long, tile_pos long").repartition(4)
                .withColumn("snapshot_ts", F.col("at").cast("timestamp_ntz")))
    first = ids.first_mentions(mentions)
    assert "SortAggregate" not in plan_of(first) and "HashAggregate" in plan_of(first)
    want = {}
    for name, at, pos, tile in made:
        order = (at, -1 if pos is None else pos, tile)
        want[name] = min(want.get(name, (order, None))[0], order), sum(row[0] == name for row in made)
    got = {r.requirement_name: ((str(r.first_ts), -1 if r.first_pos is None else r.first_pos, r.first_tile_pos), r.mentions) for r in first.collect()}
    assert got == want
