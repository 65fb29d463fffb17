"""Landing of envelopes as JSON Lines folders. All postings are made up for the tests."""

from __future__ import annotations

import json
import os

from jobstar.sources.landing import land_envelopes, read_landed

FOLDER = "raw/job_postings/2024/11/05/06_00_0"


def test_landed_lines_keep_every_field(spark, scratch):
    first = {"id": "j1", "title": "Łódź } \n {", "extra": {"deep": [1, 2.50]}, "name": 5}
    bodies = [json.dumps({"postings": [first, {}, None, {"id": "j2"}]}, indent=2), '{"postings": []}', '{"postings": [{}]} more', "{}"]
    envelopes = spark.createDataFrame([(f"{FOLDER}{i}.json", body) for i, body in enumerate(bodies)], "path string, body string")
    for _ in range(2):
        version, folders = land_envelopes(envelopes, scratch)
        assert sorted(folders) == [f"{FOLDER}0", f"{FOLDER}1"]
        assert all(os.path.exists(os.path.join(version, folder, "_SUCCESS")) for folder in folders)
        lines = [json.loads(row.value) for row in spark.read.text(os.path.join(version, folders[0])).collect()]
        assert sorted(lines, key=lambda line: line["pos"]) == [first | {"pos": 0}, {"pos": 1}, {"pos": 2}, {"id": "j2", "pos": 3}]
        got = read_landed(spark, version, folders).select("snapshot", "pos", "id", "name", "title").orderBy("pos").collect()
        assert [tuple(row) for row in got] == [(f"{FOLDER}0", 0, "j1", None, first["title"]), (f"{FOLDER}0", 1, None, None, None),
                                               (f"{FOLDER}0", 2, None, None, None), (f"{FOLDER}0", 3, "j2", None, None)]
