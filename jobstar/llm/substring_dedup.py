"""Remove passages that stand in an earlier document, found by recompression.

Word sequences are compressed in rounds: runs of one symbol and then pairs of symbols get new
names. A name is a hash of what it replaces, so it is the same in every document without any
agreement. Equal passages are compressed alike except near their ends, so two documents with
a common passage share a high-level symbol well inside it. Only windows around shared symbols
are then compared, by the document with the smallest key that holds them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.llm.arrays import RangeHash, covered, joined_words, member, mix, slices, utf8, windows, words
from jobstar.llm.packed import PACKED, SCHEMA, packed_rows, smallest, squeeze, summed, unpacked, unsqueeze

WINDOW = 50
ROUNDS = 2
#: Words at either end of a window in which its symbols can depend on what stands around it:
#: a run and a pair of up to 2 and 8 words are cut off in the two rounds.
MARGIN = 20
#: Longest symbol that two rounds make of pairs alone.
SYMBOL = 4
NOTHING = np.uint64(0xFFFFFFFFFFFFFFFF)
LAST = np.iinfo(np.int64).max


def compress(value: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and name of every symbol after the rounds of run and pair compression."""
    start = np.arange(len(value))
    for level in range(ROUNDS):
        if not len(value):
            break
        new = np.ones(len(value), bool)
        new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new)
        run = np.diff(np.append(first, len(value))).astype(np.uint64)
        start, row = start[first], row[first]
        value = np.where(run > 1, mix(value[first] + run), value[first])
        left = (mix(value + np.uint64(level + 1)) >> np.uint64(63)) == 0
        head = np.zeros(len(value), bool)
        head[:-1] = left[:-1] & ~left[1:] & (row[1:] == row[:-1])
        joined = value.copy()
        at = np.flatnonzero(head)
        joined[at] = mix(value[at] * np.uint64(3) + value[at + 1])
        stays = np.ones(len(value), bool)
        stays[at + 1] = False
        start, value, row = start[stays], joined[stays], row[stays]
    return start, value


def window_symbols(hashes: np.ndarray, row: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For windows starting at ``first``: the smallest short symbol well inside, which any equal
    window has too, or ``NOTHING``.

    Windows with three equal neighbours of up to ``SYMBOL`` words each get ``NOTHING`` as well: their
    runs may reach beyond the margin. That depends on the window's own words alone.
    """
    if not len(first):
        return np.empty(0, np.uint64)
    start, value = compress(hashes, row)
    size = np.diff(np.append(start, len(hashes)))
    short = size <= SYMBOL
    at = np.full(len(hashes), NOTHING)
    at[start[short]] = value[short]
    zone = WINDOW - 2 * MARGIN - SYMBOL + 1
    least = at[MARGIN + first]
    for step in range(1, zone):
        np.minimum(least, at[MARGIN + first + step], out=least)
    for period in range(1, SYMBOL + 1):
        same = np.concatenate([[0], np.cumsum(hashes[period:] == hashes[:-period])])
        begins = np.flatnonzero(same[2 * period:] - same[:-2 * period] == 2 * period)
        if len(begins):
            seen = np.searchsorted(begins, first + WINDOW - 3 * period, side="right") > np.searchsorted(begins, first)
            least[seen] = NOTHING
    return least


def dedup_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words joined by one space, per row of ``docs``.

    A word goes when a window of 50 consecutive words around it also stands in a document with a
    smaller key. Windows are judged on the given texts. A null text has no words. Rows with equal
    keys take nothing from each other, and a null key counts as larger than any other.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = np.uint64(buckets)
    chunks = docs.select(F.pmod(F.xxhash64(key, F.length(text)), F.lit(buckets)).cast("int").alias("chunk"),
                         F.col(key).cast("long").alias("_key"), F.col(text).alias("_text")).groupBy("chunk")

    def parts(table: pa.Table):
        """Per slice: rows, bytes, words, their hashes, and first word and key of each window."""
        data, offsets = utf8(table["_text"])
        keys = pc.fill_null(table["_key"], LAST).to_numpy()
        for low, high in slices(offsets):
            part = data[offsets[low]:offsets[high]]
            found = words(part, offsets[low:high + 1] - offsets[low])
            hashes = RangeHash(part).of(found.start, found.end)
            first, window = windows(hashes, found.row, WINDOW)
            yield low, high, part, found, hashes, first, window, keys[low:high][found.row[first]]

    def send(columns: list[tuple], reduce, chunk: int) -> pa.Table:
        if not columns:
            return SCHEMA.empty_table()
        keys, values = reduce(*(np.concatenate(c) for c in zip(*columns)))
        return packed_rows((keys % spread).astype(np.int64), buckets, chunk, keys, values)

    def symbols(table: pa.Table) -> pa.Table:
        """The chunk's inner symbols, each with 1 if one document has it and 2 if several have."""
        found = []
        for _, _, _, word, hashes, first, _, owner in parts(table):
            least = window_symbols(hashes, word.row, first)
            mark = least[1:] != least[:-1]
            new = np.append(True, mark | (owner[1:] != owner[:-1]))[:len(least)] & (least != NOTHING)
            found.append((least[new], owner[new]))
        if not found:
            return SCHEMA.empty_table()
        keys, owner = (np.concatenate(c) for c in zip(*found))
        known, low, high = smallest(keys, owner, ~owner)
        return packed_rows((known % spread).astype(np.int64), buckets, table["chunk"][0].as_py(), known, (1 + (low != ~high)).astype(np.uint8))

    def shared(table: pa.Table) -> pa.Table:
        known, holders = summed(unpacked(table, "keys", np.uint64), unpacked(table, "counts", np.uint8).astype(np.int64))
        return answer(table, known[holders > 1])

    def answer(table: pa.Table, told: np.ndarray) -> pa.Table:
        rows = []
        for chunk, keys in zip(table["chunk"].to_pylist(), table["keys"].to_pylist()):
            keys = unsqueeze(keys, np.uint64)
            keys = keys[member(keys, told)]
            if len(keys):
                rows.append({"bucket": 0, "chunk": chunk, "keys": squeeze(keys)})
        return pa.Table.from_pylist(rows, SCHEMA)

    def candidates(table: pa.Table, told: pa.Table) -> pa.Table:
        """Windows that may stand elsewhere, each with the smallest key in this chunk."""
        if not len(table):
            return SCHEMA.empty_table()
        known = np.sort(unpacked(told, "keys", np.uint64))
        found = []
        for _, _, _, word, hashes, first, window, owner in parts(table):
            least = window_symbols(hashes, word.row, first)
            chosen = (least == NOTHING) | member(least, known)
            found.append((window[chosen], owner[chosen]))
        return send(found, smallest, table["chunk"][0].as_py())

    def earlier(table: pa.Table) -> pa.Table:
        """To each chunk: its windows that stand in a smaller document of another chunk."""
        known, least = smallest(unpacked(table, "keys", np.uint64), unpacked(table, "counts", np.int64))
        rows = []
        for chunk, keys, owners in zip(table["chunk"].to_pylist(), table["keys"].to_pylist(), table["counts"].to_pylist()):
            keys, owners = unsqueeze(keys, np.uint64), unsqueeze(owners, np.int64)
            keys = keys[least[np.searchsorted(known, keys)] < owners]
            if len(keys):
                rows.append({"bucket": 0, "chunk": chunk, "keys": squeeze(keys)})
        return pa.Table.from_pylist(rows, SCHEMA)

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        elsewhere = np.sort(unpacked(told, "keys", np.uint64))
        known, least = np.empty(0, np.uint64), np.empty(0, np.int64)
        for *_, window, owner in parts(table):
            known, least = smallest(np.concatenate([known, window]), np.concatenate([least, owner]))
        counts, gone, kept = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [pa.array([], pa.string())]
        for low, high, part, word, hashes, first, window, owner in parts(table):
            goes = member(window, elsewhere) | (least[np.searchsorted(known, window)] < owner) if len(window) else np.zeros(0, bool)
            out = covered(first[goes], WINDOW, len(hashes))
            counts.append(np.bincount(word.row, minlength=high - low))
            gone.append(np.bincount(word.row[out], minlength=high - low))
            kept.append(joined_words(part, word.start[~out], word.end[~out], word.row[~out], high - low))
        return pa.table({"doc_id": table["_key"], "n_words": np.concatenate(counts), "n_removed": np.concatenate(gone),
                         "kept": pa.chunked_array(kept).combine_chunks()})

    told = chunks.applyInArrow(symbols, PACKED).groupBy("bucket").applyInArrow(shared, PACKED)
    smaller = (chunks.cogroup(told.groupBy("chunk")).applyInArrow(candidates, PACKED)
               .groupBy("bucket").applyInArrow(earlier, PACKED))
    return (chunks.cogroup(smaller.groupBy("chunk"))
            .applyInArrow(remove, "doc_id long, n_words long, n_removed long, kept string"))
