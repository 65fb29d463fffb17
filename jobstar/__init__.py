"""jobstar: a Spark-native job-postings warehouse.

Raw snapshots of a job board's search results (single JSON documents or JSON Lines
folders) are validated, flattened, deduplicated and staged, requirement names receive
stable gap-free ids, and the result is merged into a star schema of five dimensions,
one fact and one bridge table. Declarative data-quality checks, analytical reports and
Structured Streaming jobs sit on top.

Layout:
    functions/  column expressions (paths, keys, nested fields, text)
    sources/    readers and writers (raw bucket, dictionary, run log, landing)
    operators/  DataFrame -> DataFrame building blocks (dedup, ids, upsert, checks, ...)
    plans/      table builders and jobs (staging, marts, refresh, reports, models)
    streaming/  Structured Streaming jobs over landed snapshots
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
