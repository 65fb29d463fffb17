"""Equal texts: one row of each group stays."""

from __future__ import annotations

import hashlib
from collections import Counter

from jobstar.llm.exact_dedup import find_copies

#: ``row``, ``run`` and ``digest`` clash with names that the merge uses itself.
SCHEMA = "doc_id long, text string, row string, run string, digest string"


def found(spark, rows, parts=1):
    docs = spark.createDataFrame([(*r, None, "x", "y") for r in rows], SCHEMA).repartition(parts)
    return sorted(((r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.sha256)) for r in find_copies(docs).collect()), key=str)


def test_largest_key_stays(spark):
    """More runs than one round merges, so that answers travel down several rounds."""
    long = "very long " * 50_000
    rows = [(i, ["same", f"own {i}", "", None, long, " same", "Same"][i % 7 if i % 3 else 0]) for i in range(700)]
    keep, size = {}, {}
    for key, text in rows:
        keep[text or ""], size[text or ""] = max(key, keep.get(text or "", -1)), size.get(text or "", 0) + 1
    want = sorted(((key, keep[text or ""], size[text or ""], keep[text or ""] == key, hashlib.sha256((text or "").encode()).digest()) for key, text in rows), key=str)
    assert found(spark, rows, 40) == want
    assert found(spark, rows, 1) == want


def test_one_of_repeated_rows_stays(spark):
    rows = [(3, "a"), (3, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b"), (3, "c")]
    got = found(spark, rows, 3)
    assert Counter(row[:4] for row in got) == Counter([
        (3, 3, 4, True), (3, 3, 4, False), (1, 3, 4, False), (None, 3, 4, False), (None, None, 2, True), (None, None, 2, False), (3, 3, 1, True)])


def test_no_rows(spark):
    assert found(spark, []) == []
