"""Periodic runs against a search over all periods and places."""

from __future__ import annotations

import random
import re

from jobstar.llm.periodic_runs import find_runs
from jobstar.session import ship_package

#: ``runs`` and ``collapsed`` clash with the names of the result.
SCHEMA = "doc_id long, text string, runs string, collapsed string"


def runs_by_search(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = period
        while at < len(words):
            stop = at
            while stop < len(words) and words[stop] == words[stop - period]:
                stop += 1
            stretch = words[at - period:stop]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(6, 4 * period) and not smaller:
                found.append((at - period, len(stretch), period))
            at = max(stop, at + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_and_collapsed_text(spark):
    ship_package(spark)
    rng = random.Random(7)
    texts = [None, "", " \n\t ", "one", "a " * 5, "a " * 6, "  " * 9, "é é\né\té é é b", "a b " * 40]
    for _ in range(300):
        words: list[str] = []
        for _ in range(rng.randint(1, 5)):
            phrase = [rng.choice("abcdeé"[:rng.choice([1, 2, 6])]) for _ in range(rng.randint(1, 12))]
            words += (phrase * rng.randint(1, 9))[:rng.randint(1, 80)]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rows = [(i, text, "x", None) for i, text in enumerate(texts)] + [(3, "one", None, None), (None, "a " * 6, None, None)]
    got = find_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    want = []
    for key, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_search(words)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((key, runs, " ".join(word for i, word in enumerate(words) if i not in gone)))
    assert sorted(((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in got), key=str) == sorted(want, key=str)
    long = [(1, "some words said again " * 30_000, None, None), (2, " ".join(map(str, range(100_000))), None, None)]
    assert {r.doc_id: ([tuple(run) for run in r.runs], len(r.collapsed)) for r in find_runs(spark.createDataFrame(long, SCHEMA)).collect()} == {
        1: ([(0, 120_000, 4)], 21), 2: ([], len(long[1][1]))}
    assert find_runs(spark.createDataFrame([], SCHEMA)).count() == 0
