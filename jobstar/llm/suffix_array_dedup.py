"""Remove byte strings that occur more than once in a corpus, by column-wise suffix sorting.

Every window of 400 bytes is represented by the smallest hash of a short string in it, its
anchor. Windows whose anchor is unique cannot repeat. The text around the other anchors is
sent to one place per anchor and lined up there. From the last column to the first, one symbol
of every text is inserted: each round derives the order of the suffixes and the lengths of
their common prefixes from those of the round before. A window repeats where its suffix
shares at least 400 bytes with a neighbour in that order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.llm.arrays import RangeHash, member, slices, utf8
from jobstar.llm.packed import PACKED, SCHEMA, packed_rows, squeeze, summed, unpacked, unsqueeze

WINDOW = 400
ANCHOR = 16
#: Texts whose columns are inserted together.
TOGETHER = 50_000
PLACE = np.dtype([("at", "<i8"), ("left", "<i4"), ("size", "<i4")])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def anchored_runs(data: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor hash and position, first and last window start."""
    none = np.empty(0, np.int64)
    if len(data) < window:
        return none.astype(np.uint64), none, none, none
    first = np.arange(len(data) - ANCHOR + 1)
    hashes = RangeHash(data).of(first, first + ANCHOR)
    bits = np.uint64(int(len(data)).bit_length())
    least = sliding_min((hashes >> bits << bits) | first.astype(np.uint64), window - ANCHOR + 1)
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(offsets) >= window)
    whole[offsets[long]] += 1
    whole[offsets[long + 1] - window + 1] -= 1
    start = np.flatnonzero(np.cumsum(whole[:len(anchor)], dtype=np.int8))
    if not len(start):
        return none.astype(np.uint64), none, none, none
    new = np.flatnonzero(np.concatenate([[True], (np.diff(start) > 1) | (np.diff(anchor[start]) != 0)]))
    at = anchor[start[new]]
    return hashes[at], at, start[new], start[np.append(new[1:], len(start)) - 1]


def repeated_windows(group: np.ndarray, text: np.ndarray, begin: np.ndarray, left: np.ndarray, size: np.ndarray,
                     window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of repeated windows, as text number, first and last start relative to the anchor.

    Text ``i`` takes ``size[i]`` bytes from ``begin[i]`` on, with its anchor after ``left[i]`` of them.
    Texts are compared within their ``group``, lined up at the anchor. Symbol by symbol from the
    right, the order of all suffixes is a stable sort of the previous order by the new symbol, and a
    common prefix is one longer than the shortest common prefix between the two in that order.
    """
    anchor, right = begin + left, size - left
    order = np.argsort(group, kind="stable")
    _, group = np.unique(group, return_inverse=True)
    common = np.zeros(len(order) + 1, np.int64)
    inside = np.zeros(len(order), bool)
    opened, closed = [], []
    for column in range(int(right.max()) - 1, -int(left.max()) - 2, -1):
        here = (column < right[order]) & (column >= -left[order])
        symbol = np.where(here, text[np.where(here, anchor[order] + column, 0)].astype(np.int64) + 1, 0)
        key = group[order] * 257 + symbol
        if (key[1:] < key[:-1]).any():
            moved = np.argsort(key, kind="stable")
            before, after = moved[:-1], moved[1:]
            equal = np.flatnonzero((key[before] == key[after]) & (symbol[after] > 0))
            x, y = before[equal], after[equal]
            prefix = common[y].copy()
            far = np.flatnonzero(y > x + 1)
            if len(far):
                ends = np.stack([x[far] + 1, y[far] + 1], axis=1).ravel()
                prefix[far] = np.minimum.reduceat(common, ends)[::2]
            order = order[moved]
            common = np.zeros(len(order) + 1, np.int64)
            common[equal + 1] = prefix + 1
        else:
            equal = (key[1:] == key[:-1]) & (symbol[1:] > 0)
            common[1:-1] = np.where(equal, common[1:-1] + 1, 0)
        if column > 0 and common.max() < window:
            continue
        found = np.zeros(len(order), bool)
        found[order] = np.maximum(common[:-1], common[1:]) >= window
        change = np.flatnonzero(found != inside)
        for store, chosen in ((opened, change[found[change]]), (closed, change[~found[change]])):
            store.append(np.stack([chosen, np.full(len(chosen), column)]))
        inside = found
    last, first = (np.concatenate(s, axis=1) if s else np.empty((2, 0), np.int64) for s in (opened, closed))
    last, first = (x[:, np.lexsort((x[1], x[0]))] for x in (last, first))
    return first[0], first[1] + 1, last[1]


def dedup_strings(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes, per row of ``docs``.

    A byte goes when a string of ``window`` bytes that covers it also starts anywhere else, in the
    same text or another; removed bytes next to each other are one span. Strings are judged on the
    given texts and never cross them. A null text is empty. ``kept`` is binary, because a cut can
    fall inside a character. Rows with equal keys are texts like any others.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = np.uint64(buckets)
    chunks = docs.select(F.pmod(F.xxhash64(key, F.length(text)), F.lit(buckets)).cast("int").alias("chunk"),
                         F.col(key).cast("long").alias("_key"), F.col(text).alias("_text")).groupBy("chunk")

    def parts(table: pa.Table):
        """The chunk's bytes and, per slice, its place in them and its runs. Rows are sorted, so places hold from pass to pass."""
        data, offsets = utf8(table.sort_by([("_key", "ascending"), ("_text", "ascending")])["_text"])
        for low, high in slices(offsets):
            yield data, int(offsets[low]), anchored_runs(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], window)

    def anchors(table: pa.Table) -> pa.Table:
        found = [np.empty(0, np.uint64), *(runs[0] for _, _, runs in parts(table))]
        keys, counts = summed(np.concatenate(found), np.ones(sum(map(len, found)), np.int64))
        return packed_rows((keys % spread).astype(np.int64), buckets, table["chunk"][0].as_py(), keys, np.minimum(counts, 2).astype(np.uint8))

    def shared(table: pa.Table) -> pa.Table:
        known, counts = summed(unpacked(table, "keys", np.uint64), unpacked(table, "counts", np.uint8).astype(np.int64))
        told, rows = known[counts > 1], []
        for chunk, keys in zip(table["chunk"].to_pylist(), table["keys"].to_pylist()):
            keys = unsqueeze(keys, np.uint64)
            rows.append({"bucket": 0, "chunk": chunk, "keys": squeeze(keys[member(keys, told)])})
        return pa.Table.from_pylist(rows, SCHEMA)

    def surroundings(table: pa.Table, told: pa.Table) -> pa.Table:
        """The text around each shared anchor. Of equal ones in the chunk, one is sent and all are reported as repeated."""
        if not len(table):
            return SCHEMA.empty_table()
        known, chunk, found = np.sort(unpacked(told, "keys", np.uint64)), table["chunk"][0].as_py(), []
        data = np.empty(0, np.uint8)
        for data, base, (hashes, at, first, last) in parts(table):
            chosen = member(hashes, known)
            found.append(np.stack([hashes[chosen].view(np.int64), at[chosen] + base, first[chosen] + base, last[chosen] + base]))
        if not found:
            return SCHEMA.empty_table()
        hashes, at, first, last = np.concatenate(found, axis=1)
        whole = np.empty(len(at), np.uint64)
        for low, high in slices(np.append(first, last[-1:] + window)) if len(at) else ():
            origin = int(first[low])
            whole[low:high] = RangeHash(data[origin:int(last[high - 1]) + window]).of(first[low:high] - origin, last[low:high] + window - origin)
        whole ^= (at - first).astype(np.uint64)
        _, sent, back, times = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
        twice = times[back] > 1
        rows = [{"bucket": chunk % buckets, "chunk": chunk, "keys": squeeze(first[twice]), "counts": squeeze(last[twice] + 1 - first[twice])}]
        sent = sent[np.argsort(hashes[sent].view(np.uint64) % spread, kind="stable")]
        bucket = (hashes[sent].view(np.uint64) % spread).astype(np.int64)
        stops = np.searchsorted(bucket, np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(stops)):
            some = sent[stops[b]:stops[b + 1]]
            places = np.empty(len(some), PLACE)
            places["at"], places["left"], places["size"] = at[some], (at - first)[some], (last - first)[some] + window
            rows.append({"bucket": int(b), "chunk": chunk, "keys": squeeze(hashes[some]), "counts": places.tobytes(),
                         "extra": b"".join(data[first[i]:last[i] + window].tobytes() for i in some)})
        return pa.Table.from_pylist(rows, SCHEMA)

    def compare(table: pa.Table) -> pa.Table:
        """Per chunk: first start and number of repeated windows."""
        ready = table.filter(pc.is_null(table["extra"]))
        table = table.filter(pc.is_valid(table["extra"]))
        rows = ready.to_pylist()
        if len(table):
            hashes, places, text = unpacked(table, "keys", np.int64).view(np.uint64), np.frombuffer(b"".join(table["counts"].to_pylist()), PLACE), np.frombuffer(b"".join(table["extra"].to_pylist()), np.uint8)
            chunk = np.repeat(table["chunk"].to_numpy(), [len(x) // 8 for x in table["keys"].to_pylist()])
            begin = np.cumsum(places["size"].astype(np.int64)) - places["size"]
            order = np.argsort(hashes, kind="stable")
            bounds = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1], [True]]))
            order = order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]
            bounds = np.flatnonzero(np.concatenate([[True], hashes[order][1:] != hashes[order][:-1], [True]])) if len(order) else np.zeros(1, np.int64)
            low = 0
            while low < len(bounds) - 1:
                high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + TOGETHER, side="right")) - 1)
                some = order[bounds[low]:bounds[high]]
                which, first, last = repeated_windows(hashes[some], text, begin[some], places["left"][some].astype(np.int64), places["size"][some].astype(np.int64), window)
                some = some[which]
                for c in np.unique(chunk[some]):
                    own = chunk[some] == c
                    rows.append({"bucket": 0, "chunk": int(c), "keys": squeeze((places["at"][some] + first)[own]), "counts": squeeze((last - first + 1)[own].astype(np.int64))})
                low = high
        return pa.Table.from_pylist(rows, SCHEMA)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        table = table.sort_by([("_key", "ascending"), ("_text", "ascending")])
        data, offsets = utf8(table["_text"])
        change = np.zeros(len(data) + 2, np.int32)
        start, count = unpacked(told, "keys", np.int64), unpacked(told, "counts", np.int64)
        np.add.at(change, start, 1)
        np.add.at(change, start + count + window - 1, -1)
        gone = np.cumsum(change[:len(data)], dtype=np.int32) > 0
        per_row = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        filled = offsets[:-1][np.diff(offsets) > 0]
        begins[filled] = gone[filled]
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.table({"doc_id": table["_key"], "n_bytes": np.diff(offsets), "n_removed": per_row(gone), "n_spans": per_row(begins), "kept": pa.array(kept, pa.binary())})

    told = chunks.applyInArrow(anchors, PACKED).groupBy("bucket").applyInArrow(shared, PACKED)
    repeats = (chunks.cogroup(told.groupBy("chunk")).applyInArrow(surroundings, PACKED)
               .groupBy("bucket").applyInArrow(compare, PACKED))
    return (chunks.cogroup(repeats.groupBy("chunk"))
            .applyInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
