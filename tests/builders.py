"""Small raw layers built by the tests: envelopes, a listing, an optional dictionary.

All postings, companies and requirement names here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from jobstar import schemas

DICTIONARY_DDL = "requirement_id string, requirement_name string, scraped_at timestamp_ntz"


def posting(id_, name, title, category, seniority, reference, cities, salary, tiles, **extra):
    p = {"id": id_, "name": name, "title": title, "category": category, "seniority": seniority,
         "reference": reference, "location": {"places": [{"city": c} for c in cities]},
         "salary": None if salary is None else dict(zip(["from", "to", "type", "currency"], salary)),
         "tiles": None if tiles is None else {"values": [t if isinstance(t, dict) else {"type": "requirement", "value": t}
                                                         for t in tiles]}}
    p.update(extra)
    return p


# Snapshot A (2024-11-05 06:00:00) and B (2024-11-06 06:00:00) of the worked example.
SNAPSHOT_A = [
    posting("j1", "Acme", "Data Engineer", "data", ["Senior", "Mid"], "R1", ["Warsaw", "Remote"],
            (15000, 20000, "b2b", "PLN"), [{"type": "category", "value": "data"}, "Python", "SQL"]),
    posting("j2", "Acme", "Data Engineer", "data", ["Senior"], "R1", ["Kraków"], (15000, 20000, "b2b", "PLN"), ["Scala"]),
    posting("j3", "Beta", "ML Engineer", "backend", [], "R2", [], (12000, None, "permanent", "PLN"),
            ["SQL", "python", "SQL"]),
    posting("j4", "Gamma", "Tester", "testing", ["Junior"], None, ["Gdańsk"], None, None),
    posting("j5", "Delta", "Analyst", "data", ["Mid"], None, ["Łódź"], (9000, 11000, "b2b", "PLN"), ["Excel"]),
]
SNAPSHOT_B = [
    posting("j1", "Acme", "Lead Data Engineer", "data", ["Senior"], "R1", ["Warsaw"], (18000, 24000, "b2b", "PLN"),
            ["Spark", "Python"]),
    posting("j6", "Beta", "SRE", "devops", ["Mid"], "R2", ["Poznań"], (4000, 5000, "b2b", "GBP"), ["AWS", "Spark"]),
    posting("j6", "Beta", "SRE II", "devops", ["Mid"], "R3", ["Poznań"], (4000, 5000, "b2b", "GBP"), ["Go"]),
]
PATH_A = "raw/job_postings/2024/11/05/06_00_00.json"
PATH_B = "raw/job_postings/2024/11/06/06_00_00.json"


def write_raw(spark: SparkSession, folder: str, envelopes: list[tuple[str, str, dt.datetime]],
              dictionary: list[tuple] | None = None, jsonl: list[dict] | None = None,
              extra_objects: list[tuple[str, dt.datetime, int]] | None = None) -> str:
    """Write a raw layer: ``envelopes`` as (path, body, modified_at); ``jsonl`` rows with
    ``source_file`` and ``pos``; extra listing objects (markers, strays)."""
    os.makedirs(folder, exist_ok=True)
    env_rows = [(p, b) for p, b, _ in envelopes]
    spark.createDataFrame(env_rows, "path string, body string").write.parquet(f"{folder}/envelopes.parquet")
    listing = [(p, m, len(b.encode())) for p, b, m in envelopes] + list(extra_objects or [])
    spark.createDataFrame(listing, schemas.LANDED_FILES).write.parquet(f"{folder}/landed_files.parquet")
    post_schema = schemas.StructType([schemas.StructField("source_file", schemas.StringType()),
                                      schemas.StructField("pos", schemas.LongType())] + list(schemas.POSTING.fields))
    rows = [tuple([r["source_file"], r["pos"]] + [_typed(r.get(f), f) for f in schemas.POSTING_FIELDS])
            for r in (jsonl or [])]
    spark.createDataFrame(rows, post_schema).write.parquet(f"{folder}/postings.parquet")
    spark.createDataFrame([], "run_id long, snapshot_path string, started_at timestamp_ntz, "
                              "finished_at timestamp_ntz, status string, error string"
                          ).write.parquet(f"{folder}/load_runs.parquet")
    spark.createDataFrame([("data", "Data"), ("backend", "Backend"), ("testing", "Testing"), ("devops", "DevOps")],
                          "category string, label string").write.parquet(f"{folder}/requested_categories.parquet")
    if dictionary is not None:
        spark.createDataFrame(dictionary, DICTIONARY_DDL).write.parquet(f"{folder}/requirement_dictionary.parquet")
    return folder


def _typed(value, field):
    if field == "salary" and value is not None:
        return tuple(float(value[k]) if k in ("from", "to") and value[k] is not None else value[k]
                     for k in ("from", "to", "type", "currency"))
    if field == "location" and value is not None:
        return ([(p["city"],) for p in value["places"]],)
    if field == "tiles" and value is not None:
        return ([(t["type"], t["value"]) for t in value["values"]],)
    return value


def envelope(postings: list[dict]) -> str:
    return json.dumps({"criteria": "category=data", "postings": postings, "totalCount": len(postings)})


def golden(spark: SparkSession, folder: str, snapshots: str = "AB") -> str:
    envs = []
    if "A" in snapshots:
        envs.append((PATH_A, envelope(SNAPSHOT_A), dt.datetime(2024, 11, 5, 6, 0, 10)))
    if "B" in snapshots:
        envs.append((PATH_B, envelope(SNAPSHOT_B), dt.datetime(2024, 11, 6, 6, 0, 10)))
    return write_raw(spark, folder, envs)
