"""Every landed posting is accounted for, on made-up snapshots and on the dirty tables."""

from __future__ import annotations

import datetime as dt
import json

from jobstar.plans import jobs

from tests import builders

FOLDER = "raw/job_postings/2024/11/07/06_00_00"


def line(folder, pos, id_, reference):
    return {"source_file": f"{folder}/part-0.json", "pos": pos, **builders.posting(id_, "Acme", "Dev", "data", ["Mid"], reference, ["Łódź"], (1.0, 2.0, "b2b", "PLN"), ["SQL"])}


def test_counts(spark, tmp_path):
    incomplete = FOLDER.replace("/07/", "/08/")
    at = [dt.datetime(2024, 11, day, 6) for day in (5, 6, 7, 8, 9)]
    empty = "raw/job_postings/2024/11/09/06_00_00.json"
    envelopes = [(builders.PATH_A, json.dumps({"postings": builders.SNAPSHOT_A}), at[0]), (builders.PATH_B, json.dumps({"postings": builders.SNAPSHOT_B}), at[1]),
                 (empty, json.dumps({"postings": []}), at[4])]
    lines = [line(FOLDER, 0, "j6", "R1"), line(FOLDER, 0, "j6", "R1"), line(FOLDER, 1, None, "R2"), line(FOLDER, 2, None, "R3"), line(FOLDER, 3, "j9", None),
             line(incomplete, 0, "j7", "R1"), line(incomplete, 0, "j7", "R1"), line(incomplete, 1, "j8", "R1")]
    objects = [(f"{FOLDER}/part-0.json", at[2], 9), (f"{FOLDER}/_SUCCESS", at[2], 0), (f"{incomplete}/part-0.json", at[3], 9)]
    folder = builders.write_raw(spark, str(tmp_path / "raw"), envelopes, jsonl=lines, extra_objects=objects)
    assert sorted(map(tuple, jobs.load_reconciliation(spark, folder).collect())) == [
        (at[0], 5, 0, 0, 1, 1, 3, 3, 0, 0),
        (at[1], 3, 0, 0, 0, 0, 3, 1, 1, 1),
        (at[2], 5, 1, 0, 0, 0, 4, 2, 1, 1),
        (at[3], 3, 1, 2, 0, 0, 0, 0, 0, 0),
        (at[4], 0, 0, 0, 0, 0, 0, 0, 0, 0)]
