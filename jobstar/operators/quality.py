"""Declarative data-quality checks on the marts.

Each check returns its violations; no rows means a pass. The suite of declared checks
runs as a handful of aggregations (one ``count_if`` pass per table for the not-null
checks) and reports failures per check without raising.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns declared unique, per table.
UNIQUE = [
    ("dim_companies", "company_id"),
    ("dim_categories", "category_id"),
    ("dim_seniority", "seniority_id"),
    ("dim_salary_ranges", "salary_id"),
    ("dim_requirements", "requirement_id"),
    ("fct_jobs", "job_id"),
]
# Columns declared not null, per table.
NOT_NULL = [
    ("dim_companies", "company_id"), ("dim_companies", "company_name"),
    ("dim_categories", "category_id"), ("dim_categories", "category_name"),
    ("dim_seniority", "seniority_id"), ("dim_seniority", "seniority_level"),
    ("dim_salary_ranges", "salary_id"),
    ("dim_requirements", "requirement_id"), ("dim_requirements", "requirement_name"),
    ("fct_jobs", "job_id"), ("fct_jobs", "company_id"), ("fct_jobs", "title"), ("fct_jobs", "city"),
    ("fct_job_requirements", "job_id"), ("fct_job_requirements", "requirement_id"),
]
# Accepted salary currencies.
ACCEPTED_CURRENCIES = ["PLN", "EUR", "USD"]
ACCEPTED = [("dim_salary_ranges", "salary_currency", ACCEPTED_CURRENCIES)]
# Foreign keys: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("fct_jobs", "company_id", "dim_companies", "company_id"),
    ("fct_jobs", "category_id", "dim_categories", "category_id"),
    ("fct_jobs", "salary_id", "dim_salary_ranges", "salary_id"),
    ("fct_job_requirements", "job_id", "fct_jobs", "job_id"),
    ("fct_job_requirements", "requirement_id", "dim_requirements", "requirement_id"),
]
UNIQUE_COMBINATIONS = [("fct_job_requirements", ["job_id", "requirement_id"])]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Repeated non-null values: ``value`` (as text) and ``occurrences``."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count()
            .where(F.col("count") > 1)
            .select(F.col(column).cast("string").alias("value"), F.col("count").alias("occurrences")))


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Null counts of ``columns`` in one pass: ``column_name``, ``null_rows`` (all columns)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
                                  for c in columns]))
    return counts.select(stacked.alias("s")).select("s.column_name", "s.null_rows")


def check_accepted_values(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-null values outside ``values`` (exact text) with their row counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(column).count()
            .select(F.col(column).cast("string").alias("value"), F.col("count").alias("rows")))


def check_relationships(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values with no equal parent value, with child row counts.

    Rows are counted per value before the join, so a value that fills a tenth of the table is one row there.
    """
    keys = parent.select(F.col(parent_column).alias("_p"))
    counts = child.where(F.col(column).isNotNull()).groupBy(column).count()
    return (counts.join(keys, F.col(column) == keys["_p"], "left_anti")
            .select(F.col(column).cast("string").alias("value"), F.col("count").alias("rows")))


def check_unique_combination(df: DataFrame, columns: list[str]) -> DataFrame:
    """Column tuples (nulls as values) occurring more than once, with ``occurrences``."""
    return (df.groupBy(*columns).count().where(F.col("count") > 1)
            .withColumnRenamed("count", "occurrences"))


def unique_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    parts = [check_unique(marts[t], c).select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                                "value", "occurrences") for t, c in UNIQUE]
    return _union(parts)


def not_null_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    """All fifteen declared columns with their null counts (zero included)."""
    tables: dict[str, list[str]] = {}
    for t, c in NOT_NULL:
        tables.setdefault(t, []).append(c)
    parts = [check_not_null(marts[t], cols).select(F.lit(t).alias("table_name"), "column_name", "null_rows")
             for t, cols in tables.items()]
    return _union(parts)


def accepted_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    parts = [check_accepted_values(marts[t], c, v).select(F.lit(t).alias("table_name"),
                                                            F.lit(c).alias("column_name"), "value", "rows")
             for t, c, v in ACCEPTED]
    return _union(parts)


def relationships_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    parts = [check_relationships(marts[ct], cc, marts[pt], pc)
             .select(F.lit(f"{ct}.{cc}").alias("child"), "value", "rows")
             for ct, cc, pt, pc in RELATIONSHIPS]
    return _union(parts)


def unique_combination_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    parts = [check_unique_combination(marts[t], cols) for t, cols in UNIQUE_COMBINATIONS]
    return _union(parts)


def quality_report(marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared check: table_name, column_name, check_name, failures (0 = pass).

    Every check is listed even when it finds nothing, so the report always has one row
    per declared test.
    """
    spark = next(iter(marts.values())).sparkSession
    declared = ([(t, c, "unique") for t, c in UNIQUE] + [(t, c, "not_null") for t, c in NOT_NULL]
                + [(t, c, "accepted_values") for t, c, _ in ACCEPTED]
                + [(ct, cc, "relationships") for ct, cc, _, _ in RELATIONSHIPS]
                + [(t, ",".join(cols), "unique_combination") for t, cols in UNIQUE_COMBINATIONS])
    checks = spark.createDataFrame(declared, "table_name string, column_name string, check_name string")
    uniq = unique_report(marts).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    nn = not_null_report(marts).select("table_name", "column_name", F.col("null_rows").alias("failures"))
    acc = accepted_report(marts).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures"))
    rel = (relationships_report(marts)
           .select(F.split("child", r"\.")[0].alias("table_name"), F.split("child", r"\.")[1].alias("column_name"))
           .groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("failures")))
    combo_parts = [check_unique_combination(marts[t], cols)
                   .agg(F.count(F.lit(1)).alias("failures"))
                   .select(F.lit(t).alias("table_name"), F.lit(",".join(cols)).alias("column_name"), "failures")
                   for t, cols in UNIQUE_COMBINATIONS]
    found = _union([uniq.withColumn("check_name", F.lit("unique")),
                    nn.withColumn("check_name", F.lit("not_null")),
                    acc.withColumn("check_name", F.lit("accepted_values")),
                    rel.withColumn("check_name", F.lit("relationships"))]
                   + [p.withColumn("check_name", F.lit("unique_combination")) for p in combo_parts])
    joined = checks.join(found, ["table_name", "column_name", "check_name"], "left")
    return joined.select("table_name", "column_name", "check_name",
                         F.coalesce(F.col("failures"), F.lit(0)).cast("long").alias("failures"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
