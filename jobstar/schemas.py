"""Types of the raw postings and of the staging and mart tables."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

PLACE = StructType([StructField("city", StringType())])
LOCATION = StructType([StructField("places", ArrayType(PLACE))])
SALARY = StructType([
    StructField("from", DoubleType()),
    StructField("to", DoubleType()),
    StructField("type", StringType()),
    StructField("currency", StringType()),
])
TILE = StructType([StructField("type", StringType()), StructField("value", StringType())])
TILES = StructType([StructField("values", ArrayType(TILE))])

# The fields of one posting that the warehouse reads; any other key is ignored.
POSTING = StructType([
    StructField("id", StringType()),
    StructField("name", StringType()),
    StructField("title", StringType()),
    StructField("category", StringType()),
    StructField("seniority", ArrayType(StringType())),
    StructField("reference", StringType()),
    StructField("location", LOCATION),
    StructField("salary", SALARY),
    StructField("tiles", TILES),
])
POSTING_FIELDS = [f.name for f in POSTING.fields]

# An envelope file is one JSON object; only its postings array is read, each element
# kept as JSON text so that a mistyped field nulls that field and not the posting.
ENVELOPE = StructType([
    StructField("postings", ArrayType(StringType())),
    StructField("_corrupt_record", StringType()),
])

LANDED_FILES = StructType([
    StructField("path", StringType()),
    StructField("modified_at", TimestampNTZType()),
    StructField("size_bytes", LongType()),
])

STG_JOBS = StructType([
    StructField("job_id", StringType()),
    StructField("company_name", StringType()),
    StructField("title", StringType()),
    StructField("category", StringType()),
    StructField("seniority", StringType()),
    StructField("reference", StringType()),
    StructField("salary_from", DoubleType()),
    StructField("salary_to", DoubleType()),
    StructField("salary_type", StringType()),
    StructField("salary_currency", StringType()),
    StructField("city", StringType()),
    StructField("scraped_at", TimestampNTZType()),
    StructField("pos", LongType()),
])
STG_JOB_COLUMNS = [f.name for f in STG_JOBS.fields]

REQUIREMENTS = StructType([
    StructField("requirement_id", LongType()),
    StructField("requirement_name", StringType()),
    StructField("scraped_at", TimestampNTZType()),
])

JOB_REQUIREMENTS = StructType([
    StructField("job_id", StringType()),
    StructField("requirement_id", LongType()),
    StructField("scraped_at", TimestampNTZType()),
])

DICTIONARY = StructType([
    StructField("requirement_id", StringType()),
    StructField("requirement_name", StringType()),
    StructField("scraped_at", TimestampNTZType()),
])

DIM_COMPANIES = StructType([
    StructField("company_id", StringType()),
    StructField("company_name", StringType()),
    StructField("scraped_at", TimestampNTZType()),
])
DIM_CATEGORIES = StructType([
    StructField("category_id", StringType()),
    StructField("category_name", StringType()),
    StructField("scraped_at", TimestampNTZType()),
])
DIM_SENIORITY = StructType([
    StructField("seniority_id", StringType()),
    StructField("seniority_level", StringType()),
    StructField("scraped_at", TimestampNTZType()),
])
DIM_SALARY_RANGES = StructType([
    StructField("salary_id", StringType()),
    StructField("salary_from", DoubleType()),
    StructField("salary_to", DoubleType()),
    StructField("salary_type", StringType()),
    StructField("salary_currency", StringType()),
    StructField("scraped_at", TimestampNTZType()),
])
FCT_JOBS = StructType([
    StructField("job_id", StringType()),
    StructField("company_id", StringType()),
    StructField("category_id", StringType()),
    StructField("salary_id", StringType()),
    StructField("seniority_id", StringType()),
    StructField("title", StringType()),
    StructField("reference", StringType()),
    StructField("scraped_at", TimestampNTZType()),
    StructField("city", StringType()),
    StructField("row_num", LongType()),
])

MART_SCHEMAS = {
    "dim_companies": DIM_COMPANIES,
    "dim_categories": DIM_CATEGORIES,
    "dim_seniority": DIM_SENIORITY,
    "dim_salary_ranges": DIM_SALARY_RANGES,
    "dim_requirements": REQUIREMENTS,
    "fct_jobs": FCT_JOBS,
    "fct_job_requirements": JOB_REQUIREMENTS,
}
MART_NAMES = list(MART_SCHEMAS)

STATUS = StructType([
    StructField("snapshot_path", StringType()),
    StructField("snapshot_ts", TimestampNTZType()),
    StructField("arrived_at", TimestampNTZType()),
    StructField("status", StringType()),
])
