"""Learned models over the marts: job category and expected salary.

Both are Spark ML pipelines, so features are built and models are fitted on the
executors; nothing passes through the driver but the fitted coefficients.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (FeatureHasher, HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.session import materialize

HASH_FEATURES = 1 << 14
# Jobs whose MD5(job_id) starts with one of these hex digits are held out for evaluation.
HOLDOUT_PREFIXES = ["0", "1", "2"]


def holdout_flag(job_id: str = "job_id") -> F.Column:
    return F.substring(F.md5(F.col(job_id)), 1, 1).isin(HOLDOUT_PREFIXES)


def job_features(marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per non-null job id: title, category, seniority, city, salary and the
    text of its requirement names."""
    names = (marts["dim_requirements"].groupBy("requirement_id")
             .agg(F.min("requirement_name").alias("requirement_name")))
    reqs = (marts["fct_job_requirements"].where(F.col("job_id").isNotNull())
            .join(names, "requirement_id", "left")
            .groupBy("job_id").agg(F.concat_ws(" | ", F.collect_list("requirement_name")).alias("req_text")))
    cats = marts["dim_categories"].select("category_id", "category_name")
    sen = marts["dim_seniority"].select("seniority_id", "seniority_level")
    sal = marts["dim_salary_ranges"].select("salary_id", "salary_from", "salary_type", "salary_currency")
    jobs = (marts["fct_jobs"].where(F.col("job_id").isNotNull())
            .join(cats, "category_id", "left").join(sen, "seniority_id", "left").join(sal, "salary_id", "left")
            .join(reqs, "job_id", "left"))
    text = F.concat_ws(" ", F.coalesce(F.col("title"), F.lit("")), F.coalesce(F.col("req_text"), F.lit("")))
    return jobs.select("job_id", "title", "category_name", "seniority_level", "city", "salary_from",
                       "salary_type", "salary_currency", text.alias("text"))


def _text_stages(prefix: str = "") -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol=f"{prefix}tokens", pattern=r"[^\p{L}\p{N}+#.]+", toLowercase=True),
        HashingTF(inputCol=f"{prefix}tokens", outputCol=f"{prefix}tf", numFeatures=HASH_FEATURES),
        IDF(inputCol=f"{prefix}tf", outputCol=f"{prefix}tfidf"),
    ]


def category_classifier(marts: Mapping[str, DataFrame], requested: DataFrame) -> DataFrame:
    """Predict a requested category for every job from its title and requirement names.

    Trained on jobs whose category is a requested one, holding out those whose MD5(job_id)
    starts with 0, 1 or 2. Returns ``job_id``, ``predicted``, ``labelled``, ``holdout``.
    """
    wanted = requested.select(F.col("category").alias("_c")).distinct()
    feats = job_features(marts)
    feats = (feats.join(wanted, feats["category_name"] == wanted["_c"], "left")
             .withColumn("labelled", F.col("_c").isNotNull()).drop("_c")
             .withColumn("holdout", F.col("labelled") & holdout_flag()))
    # Every step of the fit and the prediction read the features.
    feats = materialize(feats, "job-features")
    train = feats.where(F.col("labelled") & ~F.col("holdout"))
    indexer = StringIndexer(inputCol="category_name", outputCol="label").fit(train)
    model = Pipeline(stages=_text_stages() + [
        LogisticRegression(featuresCol="tfidf", labelCol="label", maxIter=60, regParam=0.001,
                           family="multinomial"),
    ]).fit(indexer.transform(train))
    scored = model.transform(feats)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_name.transform(scored).select("job_id", "predicted", "labelled", "holdout")


def salary_model(marts: Mapping[str, DataFrame], currency: str = "PLN") -> DataFrame:
    """Expected lower salary bound from category, seniority, city and requirements.

    Fitted on the logarithm of all positive salaries but those of held-out jobs, so a few
    outliers do not pull every estimate. Currency and salary type are features: an estimate
    is in the job's own ones, or in ``currency`` where a job names none. Returns for every
    non-null job id the published bound (null when none) and the estimate.
    """
    feats = job_features(marts).withColumn("holdout", holdout_flag())
    feats = (feats.withColumn("published", F.coalesce(F.col("salary_from") > 0, F.lit(False)))
             .withColumn("currency", F.when(F.col("published"), F.col("salary_currency")).otherwise(F.coalesce("salary_currency", F.lit(currency))))
             .withColumn("pay", F.concat_ws(" ", "currency", "salary_type"))
             .withColumn("log_salary", F.when(F.col("published"), F.log("salary_from"))))
    # Every step of the fit and the prediction read the features.
    feats = materialize(feats, "job-features")
    named = ["category_name", "seniority_level", "city", "currency", "salary_type", "pay"]
    model = Pipeline(stages=[
        FeatureHasher(inputCols=named, outputCol="named", numFeatures=HASH_FEATURES), *_text_stages(),
        VectorAssembler(inputCols=["named", "tfidf"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_salary", regParam=0.01, elasticNetParam=0.0, maxIter=50),
    ]).fit(feats.where("published and not holdout"))
    return model.transform(feats).select("job_id", "category_name", "currency", "salary_type",
                                         F.when(F.col("published"), F.col("salary_from")).alias("published_from"),
                                         F.exp("prediction").alias("predicted_from"), "published", "holdout")


def salary_model_accuracy(estimates: DataFrame) -> DataFrame:
    """Median relative error of ``salary_model`` on held-out jobs, per category.

    ``baseline_error`` is that of the median salary of the learning jobs with the same currency
    and type, over the held-out jobs that have one. The model passes where its error is at
    most three quarters of it.
    """
    published = materialize(estimates.where("published"), "salary-estimates")
    usual = (published.where("not holdout").groupBy(F.col("currency").alias("_currency"), F.col("salary_type").alias("_type"))
             .agg(F.percentile("published_from", 0.5).alias("usual")))
    held_out = published.where("holdout").join(
        usual, F.col("currency").eqNullSafe(F.col("_currency")) & F.col("salary_type").eqNullSafe(F.col("_type")), "left")
    error = lambda estimate: F.percentile(F.abs(F.col(estimate) - F.col("published_from")) / F.col("published_from"), 0.5)
    return held_out.groupBy("category_name").agg(F.count(F.lit(1)).alias("jobs"), error("predicted_from").alias("median_error"),
                                                 error("usual").alias("baseline_error"))
