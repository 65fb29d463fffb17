"""Analytical reports over the marts, the staged snapshots and the raw layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobstar.functions.text import name_normal_form, nfc

SALARY_PARTS = ["salary_from", "salary_to", "salary_type", "salary_currency"]


def _bridge_pairs(marts: Mapping[str, DataFrame]) -> DataFrame:
    b = marts["fct_job_requirements"]
    return b.where(F.col("job_id").isNotNull() & F.col("requirement_id").isNotNull()).select(
        "job_id", "requirement_id")


def requirement_jobs(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct non-null job ids per requirement id."""
    b = marts["fct_job_requirements"].where(F.col("job_id").isNotNull())
    return b.groupBy("requirement_id").agg(F.count_distinct("job_id").alias("jobs"))


def top_requirements(marts: Mapping[str, DataFrame], k: int = 10) -> DataFrame:
    """The k requirements paired with the most distinct jobs, names from the dictionary.

    Ranked by jobs descending, then name (byte order, null last), then id. The ranking is
    a distributed top-k; only k rows are numbered.
    """
    names = (marts["dim_requirements"].groupBy("requirement_id")
             .agg(F.min("requirement_name").alias("requirement_name")))
    counted = requirement_jobs(marts).join(names, "requirement_id", "left")
    order = [F.col("jobs").desc(), F.col("requirement_name").asc_nulls_last(), F.col("requirement_id").asc_nulls_last()]
    top = counted.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"),
                      "requirement_id", "requirement_name", F.col("jobs").cast("long").alias("jobs"))


def requirements_per_category(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Jobs per category and requirement, and their share of the category's jobs."""
    cats = marts["dim_categories"].select("category_id", "category_name")
    jobs = (marts["fct_jobs"].where(F.col("job_id").isNotNull()).select("job_id", "category_id")
            .join(cats, "category_id", "left").select("job_id", "category_name"))
    per_cat = jobs.groupBy("category_name").agg(F.count_distinct("job_id").alias("_cat_jobs"))
    pairs = _bridge_pairs(marts).join(jobs, "job_id")
    counted = pairs.groupBy("category_name", "requirement_id").agg(F.count_distinct("job_id").alias("jobs"))
    names = (marts["dim_requirements"].groupBy("requirement_id")
             .agg(F.min("requirement_name").alias("requirement_name")))
    return (counted.join(per_cat, counted["category_name"].eqNullSafe(per_cat["category_name"]))
            .drop(per_cat["category_name"])
            .join(names, "requirement_id", "left")
            .select("category_name", "requirement_id", "requirement_name", F.col("jobs").cast("long"),
                    (F.col("jobs") / F.col("_cat_jobs")).alias("share")))


def _salaried_jobs(marts: Mapping[str, DataFrame]) -> DataFrame:
    f = marts["fct_jobs"].where(F.col("salary_id").isNotNull())
    sal = marts["dim_salary_ranges"].select("salary_id", *SALARY_PARTS)
    cats = marts["dim_categories"].select("category_id", "category_name")
    sen = marts["dim_seniority"].select("seniority_id", "seniority_level")
    return (f.join(sal, "salary_id").join(cats, "category_id", "left").join(sen, "seniority_id", "left"))


def salary_by_category_seniority(marts: Mapping[str, DataFrame]) -> DataFrame:
    j = _salaried_jobs(marts)
    return (j.groupBy("category_name", "seniority_level", "salary_currency", "salary_type")
            .agg(F.count(F.lit(1)).alias("jobs"), F.min("salary_from").alias("min_from"),
                 F.max("salary_from").alias("max_from"), F.avg("salary_from").alias("avg_from"),
                 F.avg("salary_to").alias("avg_to")))


def salary_percentiles_approx(marts: Mapping[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """p25, p50 and p75 of the lower salary bound per category and currency.

    ``percentile_approx`` keeps a mergeable quantile summary per group; with accuracy
    10000 the rank error is at most n/10000.
    """
    j = _salaried_jobs(marts)
    q = F.percentile_approx("salary_from", [0.25, 0.5, 0.75], accuracy)
    return (j.groupBy("category_name", "salary_currency")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category_name", "salary_currency", "n", F.col("_q")[0].alias("p25"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def company_hiring_activity(marts: Mapping[str, DataFrame]) -> DataFrame:
    f = marts["fct_jobs"]
    total = f.agg(F.count(F.lit(1))).scalar()
    per = f.where(F.col("company_id").isNotNull()).groupBy("company_id").agg(F.count(F.lit(1)).alias("_jobs"))
    d = marts["dim_companies"]
    jobs = F.coalesce(F.col("_jobs"), F.lit(0)).cast("long")
    return (d.join(per, "company_id", "left")
            .select("company_id", "company_name", jobs.alias("jobs"), (jobs / total).alias("share"),
                    F.col("scraped_at").alias("last_seen")))


def city_demand(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Jobs per city with composed and decomposed spellings counted as one.

    Cities are counted per exact text first (partial aggregation), and only the distinct
    spellings go through Unicode normalisation before the final sum.
    """
    per_text = marts["fct_jobs"].groupBy("city").agg(F.count(F.lit(1)).alias("_n"))
    return (per_text.select(nfc("city").alias("city"), "_n")
            .groupBy("city").agg(F.sum("_n").cast("long").alias("jobs")))


def repost_detection(marts: Mapping[str, DataFrame]) -> DataFrame:
    f = marts["fct_jobs"].where(F.col("reference").isNotNull() & F.col("job_id").isNotNull())
    return (f.groupBy("reference")
            .agg(F.count_distinct("job_id").alias("job_ids"), F.count_distinct("company_id").alias("companies"),
                 F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"))
            .where(F.col("job_ids") >= 2)
            .select("reference", F.col("job_ids").cast("long"), F.col("companies").cast("long"),
                    "first_seen", "last_seen"))


def requirement_cooccurrence(marts: Mapping[str, DataFrame], min_jobs: int = 1) -> DataFrame:
    """Pairs of requirement ids a < b with the number of distinct jobs asking for both.

    A self-join on job id: each job contributes the pairs of its own requirements, a set
    bounded by the size of one posting.
    """
    pairs = _bridge_pairs(marts).distinct()
    a = pairs.select("job_id", F.col("requirement_id").alias("requirement_a"))
    b = pairs.select("job_id", F.col("requirement_id").alias("requirement_b"))
    joined = a.join(b, "job_id").where(F.col("requirement_a") < F.col("requirement_b"))
    return (joined.groupBy("requirement_a", "requirement_b").agg(F.count(F.lit(1)).alias("jobs"))
            .where(F.col("jobs") >= min_jobs))


def requirement_name_variants(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Names of the dictionary that differ only in case, white space or Unicode form."""
    d = marts["dim_requirements"].where(F.col("requirement_name").isNotNull())
    distinct_names = d.select("requirement_name").distinct().select(
        "requirement_name", name_normal_form("requirement_name").alias("canonical"))
    groups = (distinct_names.groupBy("canonical")
              .agg(F.array_sort(F.collect_list("requirement_name")).alias("names"))
              .where(F.size("names") >= 2))
    ids = (d.join(distinct_names, "requirement_name")
           .groupBy("canonical").agg(F.sort_array(F.collect_list("requirement_id")).alias("_ids"),
                                     F.count_if(F.col("requirement_id").isNull()).alias("_nulls")))
    padded = F.concat(F.col("_ids"), F.array_repeat(F.lit(None).cast("long"), F.col("_nulls").cast("int")))
    return groups.join(ids, "canonical").select("canonical", "names", padded.alias("ids"))


def posting_lifetime(staged: DataFrame, snapshots: DataFrame) -> DataFrame:
    """First and last snapshot, number of snapshots and whether each job is still open
    (listed in the newest valid snapshot, empty snapshots included)."""
    last_snapshot = snapshots.agg(F.max("snapshot_ts")).scalar()
    return (staged.where(F.col("job_id").isNotNull()).groupBy("job_id")
            .agg(F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
                 F.count_distinct("scraped_at").alias("snapshots"))
            .select("job_id", "first_seen", "last_seen", F.col("snapshots").cast("long"),
                    (F.col("last_seen") == last_snapshot).alias("open")))


def job_churn_per_snapshot(staged: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per snapshot: jobs listed, new, gone since the previous snapshot, and changed.

    ``snapshots`` lists the snapshot times; the previous one is found with a window over
    that list, which holds one row per snapshot, not per posting.
    """
    cols = ["title"] + SALARY_PARTS
    # All that is asked of a job is answered where its listings meet, so they are shuffled once.
    per_job = (staged.where(F.col("job_id").isNotNull()).select("job_id", "scraped_at", "pos", *cols).repartition("job_id")
               .groupBy("job_id", "scraped_at")
               .agg(F.min_by(F.struct(*cols), F.col("pos")).alias("v")))
    times = snapshots.select(F.col("snapshot_ts").alias("scraped_at")).distinct()
    order = Window.orderBy("scraped_at")
    chain = times.select("scraped_at", F.lag("scraped_at").over(order).alias("prev_ts"),
                         F.lead("scraped_at").over(order).alias("next_ts"))
    job = Window.partitionBy("job_id")
    in_time = job.orderBy("scraped_at")
    cur = (per_job.withColumn("first_ts", F.min("scraped_at").over(job)).join(F.broadcast(chain), "scraped_at")
           .select("*", F.lag("scraped_at").over(in_time).alias("before"), F.lag("v").over(in_time).alias("pv"),
                   F.lead("scraped_at").over(in_time).alias("after")))
    changed = (F.col("before") == F.col("prev_ts")) & F.col("pv").isNotNull() & ~F.col("v").eqNullSafe(F.col("pv"))
    listed = (cur.groupBy("scraped_at")
              .agg(F.count(F.lit(1)).alias("listed"),
                   F.count_if(F.col("first_ts") == F.col("scraped_at")).alias("new"),
                   F.count_if(changed).alias("changed"),
                   F.count_if(~F.col("after").eqNullSafe(F.col("next_ts"))).alias("left")))
    # A job that is not listed again next time is gone then.
    return (times.join(listed, "scraped_at", "left").withColumn("gone", F.lag("left").over(order))
            .select(F.col("scraped_at").alias("snapshot_ts"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["listed", "new", "gone", "changed"]]))


def requirement_trend(encoded: DataFrame) -> DataFrame:
    """Per snapshot and requirement id (null is one value), staged jobs mentioning it."""
    # The mentions of a posting travel side by side, so that its path is compressed away.
    return (encoded.select("snapshot_path", "snapshot_ts", "pos", "requirement_id").repartition("snapshot_path", "pos").distinct()
            .groupBy("snapshot_ts", "requirement_id").agg(F.count(F.lit(1)).alias("jobs")))


def landing_latency(snapshots: DataFrame) -> DataFrame:
    """Delay between a snapshot's time and its arrival, and whether it arrived after a
    newer snapshot. The running minimum runs over the snapshot list, one row each."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("snapshot_ts"))
    newer = Window.orderBy("_t").rangeBetween(1, Window.unboundedFollowing)
    s = snapshots.withColumn("_t", micros)
    earliest_newer = F.min("arrived_at").over(newer)
    return s.select("snapshot_path", "snapshot_ts", "arrived_at",
                    F.timestamp_diff("SECOND", F.col("snapshot_ts"), F.col("arrived_at")).alias("delay_seconds"),
                    F.coalesce(earliest_newer < F.col("arrived_at"), F.lit(False)).alias("late"))


def distinct_companies_approx(staged: DataFrame, snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct company names per snapshot, 0 for one without postings."""
    counts = (staged.groupBy(F.col("scraped_at").alias("snapshot_ts"))
              .agg(F.approx_count_distinct("company_name", rsd).cast("long").alias("companies")))
    return (snapshots.select("snapshot_ts").distinct().join(counts, "snapshot_ts", "left")
            .select("snapshot_ts", F.coalesce("companies", F.lit(0)).cast("long").alias("companies")))


def requirement_heavy_hitters(mentions: DataFrame, share: float = 0.01) -> DataFrame:
    """Names with at least ``share`` of all mentions, with their mention counts.

    Counted exactly with a partially aggregated group-by, which meets any error bound a
    sketch would; only the names above the threshold are returned.
    """
    counts = mentions.groupBy("requirement_name").agg(F.count(F.lit(1)).alias("mentions"))
    total = mentions.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("mentions") >= F.lit(share) * total)


def job_report_table(marts: Mapping[str, DataFrame], requested: DataFrame) -> DataFrame:
    """Every job of the fact table with names instead of keys, and its sorted list of requirement names."""
    labels = requested.groupBy(F.col("category").alias("category_name")).agg(F.min("label").alias("category_label"))
    names = marts["dim_requirements"].where(F.col("requirement_name").isNotNull()).select("requirement_id", "requirement_name")
    lists = (_bridge_pairs(marts).join(names, "requirement_id")
             .groupBy("job_id").agg(F.array_sort(F.collect_set("requirement_name")).alias("requirements")))
    found = marts["fct_jobs"]
    for dimension, key in [("dim_companies", "company_id"), ("dim_categories", "category_id"),
                           ("dim_seniority", "seniority_id"), ("dim_salary_ranges", "salary_id")]:
        found = found.join(marts[dimension].drop("scraped_at"), key, "left")
    return (found.join(labels, "category_name", "left").join(lists, "job_id", "left")
            .select("job_id", "title", "reference", "company_name", "category_name", "category_label", "seniority_level",
                    *SALARY_PARTS, "city", F.coalesce("requirements", F.array().cast("array<string>")).alias("requirements"), "scraped_at"))


def job_history(listings: DataFrame) -> DataFrame:
    """One row per version of a job: an unbroken series of listings with the same fields.

    ``listings`` has at most one row per job and ``snapshot_path``. Snapshots that do not list a job
    break no series, and fields that come back later make a new version.
    """
    state = ["company_name", "title", "category", "seniority", "reference", *SALARY_PARTS, "city"]
    in_time = Window.partitionBy("job_id").orderBy("scraped_at", "snapshot_path")
    fields = F.struct(*state)
    marked = listings.where(F.col("job_id").isNotNull()).select(
        "job_id", "scraped_at", "snapshot_path", *state, F.lead("scraped_at").over(in_time).alias("next"),
        (~fields.eqNullSafe(F.lag(fields).over(in_time))).cast("long").alias("changed"))
    return (marked.withColumn("version", F.sum("changed").over(in_time))
            .groupBy("job_id", "version", *state)
            .agg(F.min("scraped_at").alias("valid_from"), F.max("scraped_at").alias("last_seen"), F.max_by("next", F.struct("scraped_at", "snapshot_path")).alias("valid_to"))
            .select("job_id", "version", "valid_from", "valid_to", "last_seen", *state))


def requirement_pay(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Per requirement, the median pay of its jobs relative to comparable jobs.

    Comparable jobs share category, seniority, currency and salary type. A ratio of 1.1
    means a tenth above their median.
    """
    peers = ["category_id", "seniority_id", "salary_currency", "salary_type"]
    jobs = (marts["fct_jobs"].where(F.col("job_id").isNotNull()).join(marts["dim_salary_ranges"].drop("scraped_at"), "salary_id")
            .where("salary_from > 0").select("job_id", "salary_from", F.struct(*peers).alias("peers")))
    usual = jobs.groupBy(F.col("peers").alias("_peers")).agg(F.percentile("salary_from", 0.5).alias("usual"))
    paid = jobs.join(usual, F.col("peers").eqNullSafe(F.col("_peers"))).select("job_id", (F.col("salary_from") / F.col("usual")).alias("ratio"))
    names = marts["dim_requirements"].groupBy("requirement_id").agg(F.min("requirement_name").alias("requirement_name"))
    return (_bridge_pairs(marts).distinct().join(paid, "job_id")
            .groupBy("requirement_id").agg(F.count(F.lit(1)).alias("jobs"), F.percentile("ratio", 0.5).alias("pay_ratio"))
            .join(names, "requirement_id", "left").select("requirement_id", "requirement_name", "jobs", "pay_ratio"))


def time_to_fill(listings: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per category, of the share of jobs still listed after some days.

    A job on the newest day of all is still open: it counts as listed for at least its days. Jobs
    of the first day are left out, since they may have been listed long before.
    """
    newest = F.struct("scraped_at", -F.col("pos"), "category")
    jobs = (listings.where(F.col("job_id").isNotNull()).groupBy("job_id")
            .agg(F.to_date(F.min("scraped_at")).alias("start"), F.to_date(F.max("scraped_at")).alias("end"),
                 F.max_by("category", newest).alias("category"))
            .groupBy("category", "start", "end").agg(F.count("*").alias("jobs")))
    first, last = jobs.agg(F.min("start")).scalar(), jobs.agg(F.max("end")).scalar()
    lengths = (jobs.where(F.col("start") > first)
               .groupBy("category", F.datediff("end", "start").cast("long").alias("days"))
               .agg(F.sum("jobs").alias("jobs"), F.sum(F.when(F.col("end") < last, F.col("jobs")).otherwise(0)).alias("closed")))
    category = Window.partitionBy("category")
    at_risk = F.sum("jobs").over(category.orderBy(F.col("days").desc()))
    return (lengths.withColumn("at_risk", at_risk)
            .withColumn("share_listed", F.product(1 - F.col("closed") / F.col("at_risk")).over(category.orderBy("days")))
            .where("closed > 0").select("category", "days", "at_risk", "closed", "share_listed"))


def salary_index(listings: DataFrame) -> DataFrame:
    """Monthly pay index per currency, 100 in its first month.

    Pay is compared within groups of equal category, seniority and salary type that both months
    have, so a changing mix of jobs does not move the index. A job counts once a month, as last listed.
    """
    group = ["salary_currency", "category", "seniority", "salary_type"]
    state = F.struct(*group, "salary_from")
    latest = (listings.where(F.col("job_id").isNotNull())
              .groupBy(F.to_date(F.date_trunc("month", "scraped_at")).alias("month"), "job_id")
              .agg(F.max_by(state, F.struct("scraped_at", -F.col("pos"), state)).alias("state")))
    pay = (latest.select("month", "state.*").where("salary_from > 0").groupBy("month", *group)
           .agg(F.count("*").alias("jobs"), F.median("salary_from").alias("pay")))
    # Number the months of each currency: a group can be compared when its last month is the one before.
    numbered = pay.withColumn("number", F.dense_rank().over(Window.partitionBy("salary_currency").orderBy("month")))
    before = Window.partitionBy(*group).orderBy("month")
    weight = F.when(F.lag("number").over(before) == F.col("number") - 1, F.lag("jobs").over(before))
    changes = (numbered.select("*", weight.alias("weight"), F.ln(F.col("pay") / F.lag("pay").over(before)).alias("change"))
               .groupBy("salary_currency", "month")
               .agg(F.sum("jobs").alias("jobs"), F.coalesce(F.sum(F.col("weight") * F.col("change")) / F.sum("weight"), F.lit(0.0)).alias("change")))
    so_far = F.sum("change").over(Window.partitionBy("salary_currency").orderBy("month"))
    return changes.select("salary_currency", "month", "jobs", (100 * F.exp(so_far)).alias("pay_index"))
