"""Raw-layer edge cases: broken envelopes, mistyped fields, incomplete folders, copies."""

from __future__ import annotations

import datetime as dt
import json
import os
from concurrent.futures import ThreadPoolExecutor

from jobstar.functions.keys import coerce_id
from jobstar.plans import jobs
from jobstar.sources.tables import read_versioned

from tests import builders

T0 = dt.datetime(2025, 1, 1, 7, 0)


def _layer(spark, scratch):
    good = builders.envelope([
        {"id": "a", "name": "Firm", "seniority": "Senior", "salary": {"from": "10.0", "to": 5.0, "type": "b2b",
                                                                      "currency": "pln"},
         "title": "Kraków Ł", "reference": "R", "extra": 1},
        {"id": "b", "name": "Firm"},
    ])
    envs = [
        ("raw/job_postings/2025/01/01/06_00_00.json", good, T0),
        ("raw/job_postings/2025/01/01/06_00_01.json", "", T0),
        ("raw/job_postings/2025/01/01/06_00_02.json", "{}", T0),
        ("raw/job_postings/2025/01/01/06_00_03.json", '{"postings": [{"id": "x", "na', T0),
        ("raw/job_postings/2025/01/01/06_00_04.json", "<html><body>503</body></html>", T0),
        ("raw/job_postings/2025/01/01/06_00_05.json", '{"postings": []}', T0),
        ("raw/job_postings/2025/01/01/06_00_06.json", '{"postings": null}', T0),
    ]
    jsonl = [
        {"source_file": "raw/job_postings/2025/01/02/06_00_00/part-0.json", "pos": 0, "id": "c", "reference": "Q"},
        {"source_file": "raw/job_postings/2025/01/02/06_00_00/part-0.json", "pos": 0, "id": "c", "reference": "Q"},
        {"source_file": "raw/job_postings/2025/01/02/06_00_00/part-0.json", "pos": 1, "id": "d", "reference": "Q"},
        {"source_file": "raw/job_postings/2025/01/03/06_00_00/part-0.json", "pos": 0, "id": "e", "reference": "Q"},
    ]
    extra = [
        ("raw/job_postings/2025/01/02/06_00_00/part-0.json", T0, 10),
        ("raw/job_postings/2025/01/02/06_00_00/_SUCCESS", T0, 0),
        ("raw/job_postings/2025/01/03/06_00_00/part-0.json", T0, 10),
        ("raw/job_postings/_tmp/upload.partial", T0, 3),
    ]
    return builders.write_raw(spark, f"{scratch}/raw", envs, jsonl=jsonl, extra_objects=extra)


def test_classification(spark, scratch):
    folder = _layer(spark, scratch)
    got = {r.path.rsplit("/", 2)[-2] + "/" + r.path.rsplit("/", 1)[-1] if "/part" in r.path or "_SUCCESS" in r.path
           else r.path.rsplit("/", 1)[-1]: (r.kind, r.reason) for r in jobs.validate_snapshots(spark, folder).collect()}
    assert got["06_00_00.json"] == ("envelope", None)
    assert got["06_00_01.json"] == ("envelope", "empty")
    assert got["06_00_02.json"] == ("envelope", "no_postings")
    assert got["06_00_03.json"] == ("envelope", "not_json")
    assert got["06_00_04.json"] == ("envelope", "not_json")
    assert got["06_00_05.json"] == ("envelope", None)
    assert got["06_00_06.json"] == ("envelope", "no_postings")
    assert got["upload.partial"] == ("other", "unexpected")
    incomplete = [r for r in jobs.validate_snapshots(spark, folder).collect() if "2025/01/03" in r.path]
    assert [(r.kind, r.reason) for r in incomplete] == [("part", "incomplete")]


def test_scan_nulls_mistyped_fields_and_collapses_copies(spark, scratch):
    folder = _layer(spark, scratch)
    rows = {(r.source, r.pos): r for r in jobs.raw_snapshot_scan(spark, folder).collect()}
    a = rows[("raw/job_postings/2025/01/01/06_00_00.json", 0)]
    assert a.seniority is None and a.salary["from"] is None and a.salary["to"] == 5.0
    assert a.salary["currency"] == "pln" and a.title == "Kraków Ł"
    assert len(rows) == 4  # two envelope postings and two distinct rows of the complete folder


def test_staging_keeps_lowest_position_per_reference(spark, scratch):
    folder = _layer(spark, scratch)
    staged = sorted((r.job_id, r.pos) for r in jobs.stg_jobs(spark, folder).collect())
    assert staged == [("a", 0), ("b", 1), ("c", 0)]


def test_roundtrip_keeps_only_schema_keys(spark, scratch):
    folder = _layer(spark, scratch)
    docs = [json.loads(r.posting_json) for r in jobs.json_roundtrip(spark, folder).orderBy("pos").collect()]
    assert set(docs[0]) == {"id", "name", "title", "category", "seniority", "reference", "location", "salary", "tiles"}
    assert docs[0]["seniority"] is None and docs[0]["title"] == "Kraków Ł"


def test_latest_snapshot_fails_without_any(spark, scratch):
    import pytest
    folder = builders.write_raw(spark, f"{scratch}/raw", [("raw/job_postings/2025/01/01/06_00_01.json", "", T0)])
    with pytest.raises(RuntimeError):
        jobs.latest_snapshot(spark, folder)


def test_bodies_hold_one_document(spark, scratch):
    good = builders.envelope([{"id": "a", "title": "T"}])
    envs = [("raw/job_postings/2025/01/01/06_00_00.json", good, T0),
            ("raw/job_postings/2025/01/01/06_00_01.json", good + " tail", T0),
            ("raw/job_postings/2025/01/01/06_00_02.json", good + good, T0),
            ("raw/job_postings/2025/01/01/06_00_03.json", good + "," + good, T0)]
    folder = builders.write_raw(spark, f"{scratch}/raw", envs)
    assert [r.reason for r in jobs.validate_snapshots(spark, folder).orderBy("path").collect()] == [None] + ["not_json"] * 3
    assert [(r.path, r.id) for r in jobs.unnest_postings(spark, folder).collect()] == [(envs[0][0], "a")]


def test_numbers_are_not_text(spark, scratch):
    body = '{"postings": [{"id": "a", "title": 5, "name": "Firm"}]}'
    folder = builders.write_raw(spark, f"{scratch}/raw", [("raw/job_postings/2025/01/01/06_00_00.json", body, T0)])
    assert [(r.id, r.title) for r in jobs.raw_snapshot_scan(spark, folder).collect()] == [("a", None)]


def test_late_snapshot_counts_at_once(spark, scratch):
    new = ("raw/job_postings/2025/01/02/06_00_00.json", builders.envelope([{"id": "a", "name": "New", "reference": "R"}]), T0)
    late = ("raw/job_postings/2025/01/01/06_00_00.json", builders.envelope([{"id": "b", "name": "Late", "reference": "Q"}]), T0)
    folder = f"{scratch}/raw"
    link = f"{scratch}/current"
    builders.write_raw(spark, f"{folder}-1", [new])
    builders.write_raw(spark, f"{folder}-2", [new, late])
    os.symlink(f"{folder}-1", link)
    assert {r.job_id for r in jobs.stg_jobs(spark, link).collect()} == {"a"}
    os.symlink(f"{folder}-2", f"{link}-next")
    os.replace(f"{link}-next", link)
    spark.catalog.clearCache()
    with ThreadPoolExecutor(2) as pool:
        calls = [pool.submit(lambda: sorted(r.job_id for r in jobs.stg_jobs(spark, link).collect())) for _ in range(2)]
    assert [c.result() for c in calls] == [["a", "b"]] * 2
    assert {r.company_name for r in jobs.dim_companies(spark, link).collect()} == {"New", "Late"}
    assert {r.job_id for r in jobs.fct_jobs(spark, link).collect()} == {"a", "b"}


def test_stored_ids_are_whole_numbers(spark):
    texts = ["12.0", " 7", "3.0000000001", "1e3", "x", "", "-4", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(coerce_id("t")).collect()] == [12, 7, None, None, None, None, -4, None]


def test_mistyped_values_inside_nested_fields_are_null(spark, scratch):
    odd = {"id": 7, "salary": {"from": 1.5, "to": "2", "type": 3, "currency": True}, "location": {"places": [{"city": 5}, {"city": "Łódź"}]},
           "seniority": ["Mid", 4], "tiles": {"values": [{"type": "requirement", "value": 10}, {"type": "requirement", "value": "10"}, {"type": 1, "value": "x"}]}}
    folder = builders.write_raw(spark, f"{scratch}/raw", [(builders.PATH_A, builders.envelope([odd, {"id": "b", "tiles": "none"}]), T0)])
    first, second = sorted(jobs.raw_snapshot_scan(spark, folder).collect(), key=lambda r: r.pos)
    assert first.id is None and tuple(first.salary) == (1.5, None, None, None) and first.seniority == ["Mid", None]
    assert [p and p.city for p in first.location.places] == [None, "Łódź"]
    assert [tuple(t) for t in first.tiles["values"]] == [("requirement", None), ("requirement", "10"), (None, "x")]
    assert second.id == "b" and second.tiles is None
    assert {r.requirement_name for r in jobs.first_mention(spark, folder).collect()} == {None, "10"}


def test_quarantine_list_is_written(spark, scratch):
    folder = _layer(spark, scratch)
    jobs.raw_snapshot_scan(spark, folder)
    listed = read_versioned(spark, jobs.quarantine_folder(spark), "path string, reason string").collect()
    assert sorted(r.reason for r in listed) == ["empty", "incomplete", "no_postings", "no_postings", "not_json", "not_json", "unexpected"]
