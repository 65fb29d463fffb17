"""Find stretches of words that repeat with a fixed period, such as a phrase said over and over.

Each word looks at its latest earlier occurrence; the distance is a lag. Words in a row with
the same lag lie on one diagonal, and its match length grows by one with each of them. Where
the lag changes, the diagonal ends, and a long enough one is a run.

A frequent word has many earlier occurrences, but only one lag per word needs to stay active if
the word is seen with what follows: of a run with period ``q``, ``q`` or more words from one
place on occur again only after whole periods. So a word is taken with the 0, 1, 3, 7, ... words
after it, and each of these sizes finds the runs with periods from more than half of it up to
all of it. Every run is found once, and the work is in proportion to the words. The steps of
all words of a slice of texts are taken together, as operations on arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.arrays import RangeHash, covered_ranges, joined_words, slices, utf8, words

#: A run has at least this many words, and this many periods.
MIN_WORDS, MIN_PERIODS = 6, 4
RUNS_TYPE = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


def latest_lag(values: np.ndarray, place: np.ndarray) -> np.ndarray:
    """How far back, by ``place``, each value occurred last; 0 where it is new. Places ascend."""
    order = np.argsort(values, kind="stable")
    again = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    lag = np.zeros(len(values), np.int64)
    lag[order[again + 1]] = place[order[again + 1]] - place[order[again]]
    return lag


def periodic_runs(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and smallest period of every run, in order of start and period; rows are apart."""
    sequence, last = RangeHash(hashes), np.searchsorted(row, row, side="right")
    found, size = [], 1
    place = np.arange(len(hashes))
    length = last - np.searchsorted(row, row)
    while True:
        # The smallest period of this size is over half of it; shorter texts hold no such run.
        place = place[(length[place] >= MIN_PERIODS * (size // 2 + 1)) & (place + size <= last[place])]
        if not len(place):
            break
        lag = latest_lag(sequence.of(place, place + size) ^ (row[place].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), place)
        lag[(lag <= size // 2) | (lag > size)] = 0
        begins = np.append(True, (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1))
        first = np.flatnonzero(begins)
        final = np.append(first[1:], len(place)) - 1
        period = lag[first]
        start, end = place[first] - period, place[final] + size
        long = (period > 0) & (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
        found.append(np.stack([start[long], end[long], period[long]]))
        size *= 2
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def runs_column(text: Column) -> Column:
    """Struct per text: its ``runs`` by start and period, and the ``collapsed`` text.

    Words are runs of characters other than white space, numbered from 0. A run is a longest
    stretch in which words ``period`` apart are equal, with no smaller period, of at least six
    words and four periods. The collapsed text keeps the first period of every run and all
    words outside of runs, joined by one space. A null, empty or blank text has no runs and an
    empty collapsed text.
    """

    def run(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        kept, parts, counts = [pa.array([], pa.string())], [], [np.empty(0, np.int64)]
        for low, high in slices(offsets):
            part = data[offsets[low]:offsets[high]]
            found = words(part, offsets[low:high + 1] - offsets[low])
            start, end, period = periodic_runs(RangeHash(part).of(found.start, found.end), found.row)
            stays = ~covered_ranges(start + period, end, len(found.row))
            kept.append(joined_words(part, found.start[stays], found.end[stays], found.row[stays], high - low))
            owner = found.row[start] if len(start) else start
            parts.append(np.stack([start - np.searchsorted(found.row, owner), end - start, period]))
            counts.append(np.bincount(owner, minlength=high - low))
        values = np.concatenate(parts, axis=1) if parts else np.empty((3, 0), np.int64)
        stops = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        runs = pa.StructArray.from_arrays([pa.array(v) for v in values], names=["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(stops), runs), pa.chunked_array(kept).combine_chunks()],
                                          names=["runs", "collapsed"])

    return F.arrow_udf(run, RUNS_TYPE)(text)


def find_runs(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``, see :func:`runs_column`. Repeated rows are treated alike."""
    return docs.select(F.col(key).alias("doc_id"), runs_column(F.col(text)).alias("_found")).select("doc_id", "_found.*")
