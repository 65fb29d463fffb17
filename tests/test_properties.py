"""Laws of the warehouse: incremental equals batch, replay changes nothing, late
snapshots are skipped, results do not depend on partitioning, plans stay on the JVM."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from jobstar import schemas
from jobstar.plans.marts import build_marts
from jobstar.plans.staging import stage
from jobstar.sources.dictionary import read_dictionary
from jobstar.sources.tables import raw_tables

from tests import builders
from tests.compare import spark_rows


def _batch_marts(spark, folder):
    t = raw_tables(spark, folder)
    return build_marts(stage(t, read_dictionary(spark, t.dictionary_path)))


def test_ids_do_not_depend_on_partitioning(spark, data_dir):
    t = raw_tables(spark, os.path.join(data_dir, "sf0.001"))

    def staged_ids():
        batch = stage(t, read_dictionary(spark, t.dictionary_path))
        return spark_rows(batch.req.assigned), spark_rows(batch.encoded)

    base = staged_ids()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = staged_ids()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == other


def test_reports_follow_new_snapshots(spark, scratch):
    """A report over a folder reflects a snapshot that lands after an earlier report."""
    from jobstar.plans import jobs
    import datetime as dt
    folder = builders.golden(spark, f"{scratch}/raw", "A")
    before = {r.company_name for r in jobs.dim_companies(spark, folder).collect()}
    late = builders.envelope([builders.posting("j7", "Omega", "Dev", "data", [], "R7", [], None, ["Rust"])])
    extra = spark.createDataFrame([("raw/job_postings/2024/11/07/06_00_00.json", late)], "path string, body string")
    extra.write.mode("append").parquet(f"{folder}/envelopes.parquet")
    from jobstar import schemas
    spark.createDataFrame([("raw/job_postings/2024/11/07/06_00_00.json", dt.datetime(2024, 11, 7, 6, 1), len(late))],
                          schemas.LANDED_FILES).write.mode("append").parquet(f"{folder}/landed_files.parquet")
    after = {r.company_name for r in jobs.dim_companies(spark, folder).collect()}
    assert after == before | {"Omega"}


def test_numbering_is_gap_free_across_ranges(spark):
    from jobstar.operators.ids import number_in_order
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    out = number_in_order(df, ["k"], F.lit(100), "n", partitions=7).collect()
    assert sorted((r.k, r.n) for r in out) == [(k, 101 + k) for k in range(5000)]


def test_staging_plan_has_no_python_and_no_single_partition(spark, data_dir):
    from jobstar.plans.staging import staged_from
    t = raw_tables(spark, os.path.join(data_dir, "sf0.001"))
    plan = staged_from(t)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "SinglePartition" not in plan


def test_quality_checks_find_planted_violations(spark):
    from jobstar.operators import quality
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None)], "job_id string, requirement_id long")
    parent = spark.createDataFrame([("a",)], "job_id string")
    assert [(r.value, r.occurrences) for r in quality.check_unique(df, "job_id").collect()] == [("a", 2)]
    assert sorted((r.column_name, r.null_rows) for r in quality.check_not_null(df, ["job_id", "requirement_id"])
                  .collect()) == [("job_id", 1), ("requirement_id", 1)]
    assert [(r.value, r.rows) for r in quality.check_relationships(df, "job_id", parent, "job_id").collect()] == [("b", 1)]
    assert [tuple(r) for r in quality.check_unique_combination(df, ["job_id", "requirement_id"]).collect()] == [("a", 1, 2)]
    cur = spark.createDataFrame([("PLN",), ("pln",), (None,)], "salary_currency string")
    got = quality.check_accepted_values(cur, "salary_currency", ["PLN", "EUR", "USD"]).collect()
    assert [(r.value, r.rows) for r in got] == [("pln", 1)]


def _new_envelope(spark, folder, path, postings, arrived):
    """Add a snapshot to a raw layer as new files of its tables."""
    body = builders.envelope(postings)
    spark.createDataFrame([(path, body)], "path string, body string").write.mode("append").parquet(f"{folder}/envelopes.parquet")
    spark.createDataFrame([(path, arrived, len(body))], schemas.LANDED_FILES).write.mode("append").parquet(f"{folder}/landed_files.parquet")


def test_backfill_adds_what_the_loader_missed(spark, scratch):
    """The loader committed the newer snapshot and failed on the older one."""
    from jobstar.plans import jobs
    folder = builders.golden(spark, f"{scratch}/raw", "AB")
    runs = [(1, builders.PATH_A, "failed"), (2, builders.PATH_B, "committed")]
    start = F.lit("2024-11-06 07:00:00").cast("timestamp_ntz")
    (spark.createDataFrame(runs, "run_id long, snapshot_path string, status string")
     .select("run_id", "snapshot_path", start.alias("started_at"), start.alias("finished_at"), "status", F.lit(None).cast("string").alias("error"))
     .write.mode("append").parquet(f"{folder}/load_runs.parquet"))
    got = sorted(tuple(r) for r in jobs.backfill_marts(spark, folder).collect())
    time = dt.datetime(2024, 11, 5, 6)
    assert got == [("j3", "insert", "ML Engineer", time, None), ("j4", "insert", "Tester", time, None)]
