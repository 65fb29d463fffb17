"""Tokenize documents and pack them into as few fixed-size training sequences as possible.

The packing works on the number of pieces of each length, of which there are at most as many
as a sequence has tokens, so its cost does not grow with the corpus. Large lengths are split
into groups of equal cardinality and rounded up to the longest of their group; a linear
program over the few rounded sizes chooses how often each combination is used. The actual
lengths then take the places of the rounded ones, and small pieces fill the gaps, each where
it fits best. Spark numbers the pieces of every length and each piece looks up its place.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobstar.llm.arrays import RangeHash, lower_ascii, slices, table, utf8, words
from jobstar.llm.id_cache import CACHED_SLICE, IdCache
from jobstar.session import materialize

CAPACITY = 4096
END_ID = 1
#: Lengths over this part of a sequence are large.
LARGE = 1 / 4
GROUPS = 48
PUNCTUATION = b".,;:!?"


_CACHES: dict[str, IdCache] = {}


def word_ids(model: str) -> IdCache:
    """Ids per distinct word part, after the end id.

    Only for tokenizers that drop white space and never join letters with punctuation, so
    that a text's ids are those of its parts in order.
    """
    if model not in _CACHES:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(model)
        _CACHES[model] = IdCache(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], [END_ID])
    return _CACHES[model]


def parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of word parts: words, cut where a letter or digit is followed by common punctuation."""
    found = words(data, offsets)
    if len(data) < 2:
        return found.start, found.end, found.row
    letter = table(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")[data]
    lead = (data >= 0xC3) & (data <= 0xC9)
    # U+00D7 and U+00F7 are signs, and U+0130 turns into two characters in lower case.
    latin = lead[:-1] & ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))) & ~((data[:-1] == 0xC4) & (data[1:] == 0xB0))
    letter[1:] |= latin
    cut = np.flatnonzero(letter[:-1] & table(PUNCTUATION)[data[1:]]) + 1
    cut = cut[~np.isin(cut, offsets)]
    start = np.sort(np.concatenate([found.start, cut]))
    end = np.sort(np.concatenate([found.end, cut]))
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def document_ids(texts: pa.Array, model: str):
    """Ids of each text followed by the end id, as one array per text; ``model`` is the tokenizer's JSON."""
    known = word_ids(model)
    data, offsets = utf8(texts)
    for low, high in slices(offsets, CACHED_SLICE):
        part, ends = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        start, end, row = parts(part, ends)
        raw = part.tobytes()
        # Special tokens such as <|end|> are told apart by case; everything else is not.
        hashes = RangeHash(part if b"<|" in raw else lower_ascii(part)).of(start, end)
        at, size = known.places(hashes, lambda i: raw[start[i]:end[i]].decode())
        stops = np.searchsorted(row, np.arange(high - low), side="right")
        at, size = np.insert(at, stops, 0), np.insert(size, stops, 1)
        yield from np.split(known.ids(at, size), np.cumsum(size)[stops + np.arange(high - low)][:-1])


PIECE_TYPE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
                 capacity: int = CAPACITY) -> DataFrame:
    """Every document's ids cut into pieces of ``capacity`` ids, the last one possibly shorter."""
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()

    def run(batches):
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), document_ids(batch.column(1), model)):
                rows += [(doc, at // capacity, at, len(cut := ids[at:at + capacity]), zlib.crc32(cut.astype("<u4").tobytes()))
                         for at in range(0, len(ids), capacity)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("_text")).mapInArrow(run, PIECE_TYPE)


def best_combinations(sizes: list[int], demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of ``sizes`` (columns) and how often, possibly in part, each is used so
    that all demand is met with the fewest sequences: a linear program by the simplex method."""
    most = capacity // min(sizes)
    found = {tuple(np.bincount(c, minlength=len(sizes))) for n in range(1, most + 1)
             for c in itertools.combinations_with_replacement(range(len(sizes)), n) if sum(sizes[i] for i in c) <= capacity}
    columns = np.array(sorted(found), float).T
    basis = np.diag([float(capacity // size) for size in sizes])
    # Groups of equal cardinality make ties, on which the method could turn in circles.
    demand = demand * (1 + 1e-6 * np.sqrt(np.arange(2, len(sizes) + 2)))
    while True:
        inverse = np.linalg.inv(basis)
        amount = inverse @ demand
        gain = inverse.sum(axis=0) @ columns
        best = int(gain.argmax())
        if gain[best] <= 1 + 1e-9:
            return basis, np.maximum(amount, 0)
        change = inverse @ columns[:, best]
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        basis[:, int(ratio.argmin())] = columns[:, best]


class Plan:
    """Places for runs of equal pieces: pieces ``rank`` to ``rank + count`` of a ``length`` go to
    consecutive sequences from ``sequence`` on, all at ``offset``."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.used: dict[int, int] = defaultdict(int)
        self.room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.open = 0  # bit r is set where some sequence has room r

    def add(self, first: int, count: int, room: int) -> None:
        self.room[room].append((first, count))
        self.open |= 1 << room

    def new(self, count: int) -> tuple[int, int]:
        self.sequences += count
        return self.sequences - count, count

    def put(self, length: int, first: int, count: int, room: int) -> None:
        self.runs.append((length, self.used[length], count, first, self.capacity - room))
        self.used[length] += count

    def best_fit(self, length: int, count: int) -> None:
        """Place pieces one by one in the fullest sequences that have room, then in new ones."""
        while count:
            fitting = self.open >> length
            if not fitting:
                self.add(*self.new(-(-count // (self.capacity // length))), self.capacity)
                continue
            room = length + (fitting & -fitting).bit_length() - 1
            first, free = self.room[room].pop()
            if not self.room[room]:
                self.open ^= 1 << room
            now = min(free, count)
            self.put(length, first, now, room)
            if free > now:
                self.add(first + now, free - now, room)
            self.add(first, now, room - length)
            count -= now


def plan_packing(lengths: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Pack ``lengths`` (pieces per length) into sequences of ``capacity``.

    Where best fit alone happens to need fewer sequences than linear grouping, its plan is taken.
    """
    simple = Plan(capacity)
    for length in sorted(lengths, reverse=True):
        simple.best_fit(length, lengths[length])
    return min(_grouped(lengths, capacity), simple, key=lambda plan: plan.sequences)


def _grouped(lengths: dict[int, int], capacity: int) -> Plan:
    plan = Plan(capacity)
    left = dict(lengths)
    large = sorted((n for n in left if capacity * LARGE < n < capacity), reverse=True)
    total = sum(left[n] for n in large)
    groups: list[list[list[int]]] = [[] for _ in range(GROUPS)]
    seen = 0
    for length in large:
        count = left.pop(length)
        while count:
            group = min(GROUPS - 1, seen * GROUPS // total)
            ends = -(-(group + 1) * total // GROUPS)
            now = min(count, ends - seen)
            groups[group].append([length, now])
            seen, count = seen + now, count - now
    groups = [g for g in groups if g]
    if groups:
        demand = np.array([sum(n for _, n in g) for g in groups], float)
        basis, amount = best_combinations([g[0][0] for g in groups], demand, capacity)
        for column, times in zip(basis.T, np.floor(amount + 1e-9).astype(int)):
            held = [min(times, sum(n for _, n in groups[i]) // int(k)) for i, k in enumerate(column) if k]
            if not (times := min(held)):
                continue
            ranges = [(*plan.new(times), capacity)]
            for i in np.repeat(np.arange(len(groups)), column.astype(int)):
                filled = []
                while ranges:
                    first, count, room = ranges.pop()
                    length, have = groups[i][0]
                    now = min(count, have)
                    plan.put(length, first, now, room)
                    filled.append((first, now, room - length))
                    if now < count:
                        ranges.append((first + now, count - now, room))
                    groups[i][0][1] -= now
                    if not groups[i][0][1]:
                        groups[i].pop(0)
                ranges = filled
            for first, count, room in ranges:
                plan.add(first, count, room)
    for length, count in itertools.chain.from_iterable(groups):
        left[length] = left.get(length, 0) + count
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    Each piece is numbered among those of its length: within hash slices, then shifted by the
    sizes of earlier slices, so a very common length is spread over many tasks.
    """
    spark = pieces.sparkSession
    slices_ = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices_)).cast("int"))
    sizes = sliced.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    lengths = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}  # at most `capacity` rows
    plan = plan_packing(lengths, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    starts = (runs[:, 0] << 44) + runs[:, 1]
    before = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    within = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece")
    ranked = (sliced.withColumn("_within", F.row_number().over(within) - 1)
              .join(before, ["length", "_slice"])
              .withColumn("_rank", F.col("_within") + F.col("_before")))

    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rank = rank.to_numpy()
        run = runs[np.searchsorted(starts, (length.to_numpy() << 44) + rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])], names=["sequence_id", "offset"])

    placed = F.arrow_udf(place, "sequence_id long, offset long")("length", "_rank")
    return ranked.withColumn("_place", placed).select(*pieces.columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id",
                   capacity: int = CAPACITY) -> DataFrame:
    """Every row of ``docs`` tokenized, cut and packed.

    A null text counts as empty and still gives the end id. Rows with equal keys are packed
    like any others. Token ids are computed once; packing works on the written pieces.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer_path, text, key, capacity), "token-pieces"), capacity)
