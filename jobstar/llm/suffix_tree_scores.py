"""Score texts by a probabilistic suffix tree over words, learned from the corpus.

States are contexts: none, the word before, or the two words before. A context is kept when its
successors coincide far more often than those of the next shorter one; otherwise the shorter state
applies. A kept state gives each successor its count less one, and what that leaves over to the
distribution of the shorter state, so a successor seen once says nothing by itself.

The counts grow with the corpus and are never held in one place. Documents are grouped into
chunks of bounded size. Chunks first send shortened keys of their word pairs, to learn which ones
the corpus repeats. Only those, and the triples they form, are then counted by longer keys:
buckets sum them and answer each chunk in the order of its keys. Of the chunks that hold a
repeated sequence, one adds it to the totals of its context.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.arrays import RangeHash, lower_ascii, mix, slices, utf8, words
from jobstar.llm.packed import PACKED, compressed, packed_rows, restored, summed, unpacked

END = np.uint64(0x5EED0F7E47E11D)
#: A context is kept when its successors coincide this many times as often as after the shorter one.
DIVERGENCE = 4.0
#: Bytes of text in a chunk, about; a longer text is still taken whole.
CHUNK_BYTES = 24 << 20
#: Bits of a shortened key beyond those that number all tokens. Each one halves the share of pairs taken for repeated ones.
SPARE_BITS = 3
#: The same for the keys that are counted: one in 2^28 sequences may share its key with another.
KEY_BITS = 28
HALF = np.uint64(32)
#: Kinds of messages: which pairs are repeated, counts of sequences, and what follows them.
MARKS, COUNTS, STATES = range(3)
MESSAGE = "kind int, chunk int, bucket int, keys binary, counts binary, extra binary"
MESSAGES = pa.schema([(name, pa.int32()) for name in ("kind", "chunk", "bucket")] + [(name, pa.binary()) for name in ("keys", "counts", "extra")])
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
SCORE_NAMES = [column.split()[0] for column in SCORES.split(", ")]


def tokens(texts: pa.Array):
    """For slices of rows: first row, last row, and row and hash of every token; an end closes each text."""
    data, offsets = utf8(texts)
    for low, high in slices(offsets):
        part = lower_ascii(data[offsets[low]:offsets[high]])
        found = words(part, offsets[low:high + 1] - offsets[low])
        stops = np.searchsorted(found.row, np.arange(high - low), side="right")
        yield low, high, np.insert(found.row, stops, np.arange(high - low)), np.insert(RangeHash(part).of(found.start, found.end), stops, END)


def ordered(keys: np.ndarray) -> np.ndarray:
    """Places of 64-bit keys in ascending order. Sorting values with the place in their low bits beats ``argsort``."""
    low = np.uint64(len(keys).bit_length())
    # Done in place: the keys of a chunk are most of what a task holds.
    ranked = keys >> low
    ranked <<= low
    ranked |= np.arange(len(keys), dtype=np.uint64)
    ranked.sort()
    ranked &= (np.uint64(1) << low) - np.uint64(1)
    order = ranked.view(np.int64)
    found = keys[order]
    return order if (found[1:] >= found[:-1]).all() else order[np.argsort(found, kind="stable")]


def distinct(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the place of every key among them, and the sums of its values."""
    order = ordered(keys)
    ranked = keys[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(keys)]
    place = np.empty(len(keys), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32)
    place -= 1
    first = np.flatnonzero(new)
    ranked = ranked[first]
    return ranked, place, *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)


def corpus_totals(docs: DataFrame, buckets: int) -> tuple[int, int, float]:
    """Training tokens, distinct training tokens, and how often two of them coincide."""

    def send(batches):
        keys, counts = np.empty(0, np.uint64), np.empty(0, np.uint32)
        for batch in batches:
            found = np.concatenate([np.empty(0, np.uint64), *(token for _, _, _, token in tokens(batch.column(0)))])
            more, _, often = distinct(found, np.ones(len(found), np.uint32))
            keys, _, counts = distinct(np.concatenate([keys, more]), np.concatenate([counts, often]).astype(np.uint32))
            counts = counts.astype(np.uint32)
        yield from packed_rows((keys % np.uint64(buckets)).astype(np.int64), buckets, 0, keys, counts).to_batches()

    def total(table: pa.Table) -> pa.Table:
        _, counts = summed(unpacked(table, "keys", np.uint64), unpacked(table, "counts", np.uint32).astype(np.float64))
        return pa.table({"n": [counts.sum()], "v": [float((counts > 0).sum())], "q": [(counts * counts).sum()]})

    trained = docs.where("_trained").select("_text")
    n, v, q = (trained.mapInArrow(send, PACKED).groupBy("bucket").applyInArrow(total, "n double, v double, q double")
               .agg(F.sum("n"), F.sum("v"), F.sum("q")).first())
    return int(n or 0), int(v or 0), (q or 0.0) / max(1.0, (n or 0.0) ** 2)


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every token, the tokens with a word before them, and a key for these two words."""
    rows, found = [np.empty(0, np.int32)], [np.empty(0, np.uint64)]
    for low, _, row, token in tokens(texts):
        rows.append((row + low).astype(np.int32))
        found.append(token)
    row, token = np.concatenate(rows), np.concatenate(found)
    del rows, found
    at = (np.flatnonzero(row[1:] == row[:-1]) + 1).astype(np.int32)
    return row, token, at, longer(token[at - 1], token[at])


def longer(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Keys of sequences made longer by one token."""
    return mix(before + mix(token))


class Listed(NamedTuple):
    """The sequences of one chunk whose counts matter."""

    row: np.ndarray
    #: For one, two and three tokens: the listed sequence that ends at each token, -1 where there is none.
    ending: list[np.ndarray]
    keys: np.ndarray
    counts: np.ndarray
    #: The listed sequence without the last token, -1 for single tokens.
    context: np.ndarray


def listed(texts: pa.Array, trained: np.ndarray, repeated: np.ndarray) -> Listed:
    """All words, the pairs marked as ``repeated``, and the triples made of two such pairs."""
    row, token, at, pair = sequences(texts)
    pairs, place, pair_counts = distinct(pair, trained[row[at]].astype(np.uint32))
    pairs, pair_counts = pairs[repeated], pair_counts[repeated]
    marked = repeated[place]
    at, pair, place = at[marked], pair[marked], place[marked]
    words_, ending, word_counts = distinct(token, trained[row].astype(np.uint32))
    slot = np.cumsum(repeated, dtype=np.int64) - 1
    second = np.full(len(token), -1, np.int32)
    second[at] = slot[place]
    # A marked pair right after another one in the same text makes a triple.
    follows = np.flatnonzero(at[1:] == at[:-1] + 1) + 1
    follows = follows[row[at[follows]] == row[at[follows] - 2]]
    triples, third_place, triple_counts = distinct(longer(pair[follows - 1], token[at[follows]]), trained[row[at[follows]]].astype(np.uint32))
    third = np.full(len(token), -1, np.int32)
    third[at[follows]] = third_place

    keys = np.concatenate([words_, pairs, triples])
    order = ordered(keys)
    rank = np.empty(len(keys), np.int32)
    rank[order] = np.arange(len(keys), dtype=np.int32)
    first_pair, first_triple = len(words_), len(keys) - len(triples)
    ends = [rank[ending]]
    for index, start in ((second, first_pair), (third, first_triple)):
        held = index >= 0
        moved = np.full(len(token), -1, np.int32)
        moved[held] = rank[start + index[held]]
        ends.append(moved)
    context = np.full(len(keys), -1, np.int32)
    for shorter, these in zip(ends, ends[1:]):
        held = np.flatnonzero(these >= 0)
        context[these[held]] = shorter[held - 1]
    return Listed(row, ends, keys[order], np.concatenate([word_counts, pair_counts, triple_counts])[order].astype(np.uint64), context)


def message(kind: int, chunk: int, bucket: int, keys: np.ndarray | None, *columns: np.ndarray) -> dict:
    held = {name: compressed(c) for name, c in zip(("counts", "extra"), columns)}
    return {"kind": kind, "chunk": chunk, "bucket": bucket, "keys": None if keys is None else compressed(np.diff(keys, prepend=np.uint64(0))),
            "counts": None, "extra": None} | held


def to_buckets(kind: int, chunk: int, buckets: int, keys: np.ndarray, *columns: np.ndarray, shift: int = 0) -> pa.Table:
    """Messages with sorted keys, one per range of keys; a range is a bucket. ``shift`` cuts low bits of the keys off."""
    stops = np.searchsorted(((keys >> HALF) * np.uint64(buckets)) >> HALF, np.arange(buckets + 1, dtype=np.uint64))
    return pa.Table.from_pylist([message(kind, chunk, int(b), keys[stops[b]:stops[b + 1]] >> np.uint64(shift), *(c[stops[b]:stops[b + 1]] for c in columns))
                                 for b in np.flatnonzero(np.diff(stops))], MESSAGES)


def received(table: pa.Table, name: str, kind) -> np.ndarray:
    """One column of all messages as one array."""
    parts = [restored(x, kind) for x in table[name].to_pylist()]
    return np.concatenate([np.empty(0, kind), *(map(np.cumsum, parts) if name == "keys" else parts)]).astype(kind)


def answered(table: pa.Table, kind: int, name: str, dtype) -> np.ndarray:
    """The answers of one kind in the order of the keys that were asked."""
    return received(table.filter(pc.equal(table["kind"], kind)).sort_by("bucket"), name, dtype)


def answers(kind: int, asked: pa.Table, *columns: np.ndarray) -> pa.Table:
    """Values for the keys of each asking message, without the keys."""
    sizes = [len(restored(x, np.uint64)) for x in asked["keys"].to_pylist()]
    stops = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return pa.Table.from_pylist([message(kind, chunk, bucket, None, *(c[low:high] for c in columns)) for chunk, bucket, low, high in
                                 zip(asked["chunk"].to_pylist(), asked["bucket"].to_pylist(), stops, stops[1:])], MESSAGES)


def score_documents(docs: DataFrame, held_out: Callable[[Column], Column], text: str = "text", key: str = "doc_id") -> DataFrame:
    """Base-10 log probabilities of every text under single-word counts and under the tree.

    ``held_out`` says, from the key, which rows the counts leave out. Words are runs without
    white space, A-Z folded, and each text ends with an end token, so a null or empty text has one
    token. Rows with equal keys are scored one by one. Contexts are up to two words long.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(partitions, -(-size // CHUNK_BYTES))
    source = docs.select(F.pmod(F.xxhash64(key, F.length(text)), F.lit(buckets)).cast("int").alias("chunk"), F.col(key).cast("long").alias("_key"),
                         (~F.coalesce(held_out(F.col(key)), F.lit(False))).alias("_trained"), F.col(text).alias("_text"))
    total, vocabulary, coincide = corpus_totals(source, partitions)
    short, shift = (max(0, 64 - spare - total.bit_length()) for spare in (SPARE_BITS, KEY_BITS))

    def parts(texts: pa.Table) -> tuple[int, np.ndarray, pa.Array]:
        return texts["chunk"][0].as_py(), texts["_trained"].to_numpy().astype(bool), texts["_text"].combine_chunks()

    def repeated(told: pa.Table) -> np.ndarray:
        return answered(told, MARKS, "counts", np.uint8).astype(bool)

    def send_pairs(texts: pa.Table) -> pa.Table:
        chunk, trained, column = parts(texts)
        row, _, at, pair = sequences(column)
        keys, _, counts = distinct(pair, trained[row[at]].astype(np.uint32))
        return to_buckets(MARKS, chunk, buckets, keys, np.minimum(counts, 2).astype(np.uint8), shift=short)

    def mark_pairs(asked: pa.Table) -> pa.Table:
        """Which pairs training texts seem to repeat; short keys let a few others through."""
        keys = received(asked, "keys", np.uint64)
        _, place, sums = distinct(keys, received(asked, "counts", np.uint8).astype(np.int64))
        return answers(MARKS, asked, (sums > 1).astype(np.uint8)[place])

    def ask(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not len(texts):
            return MESSAGES.empty_table()
        chunk, trained, column = parts(texts)
        own = listed(column, trained, repeated(told))
        return to_buckets(COUNTS, chunk, buckets, own.keys, own.counts, shift=shift)

    def answer_counts(asked: pa.Table) -> pa.Table:
        """Counts in all training texts; one of the chunks that hold a sequence is told to report it."""
        keys = received(asked, "keys", np.uint64)
        known, place, sums = distinct(keys, received(asked, "counts", np.uint64))
        reporter = np.empty(len(known), np.int64)
        reporter[place] = np.arange(len(keys))
        return answers(COUNTS, asked, sums[place], (reporter[place] == np.arange(len(keys))).astype(np.uint8))

    def report(texts: pa.Table, told: pa.Table) -> pa.Table:
        """Per context: how often repeated successors follow beyond their first time, and how often two of them coincide."""
        if not len(texts):
            return MESSAGES.empty_table()
        chunk, trained, column = parts(texts)
        own = listed(column, trained, repeated(told))
        counts = answered(told, COUNTS, "counts", np.uint64).astype(np.float64)
        mine = (own.context >= 0) & (counts > 1) & (answered(told, COUNTS, "extra", np.uint8) > 0)
        context, counts = own.context[mine], counts[mine]
        mass, same = (np.bincount(context, x, minlength=len(own.keys)) for x in (counts - 1, counts * (counts - 1)))
        held = np.flatnonzero(mass)
        return to_buckets(STATES, chunk, buckets, own.keys[held], mass[held].astype(np.uint64), same[held].astype(np.float32), shift=shift)

    def answer_states(asked: pa.Table, reports: pa.Table) -> pa.Table:
        """Per sequence: how much its repeated successors weigh, and how likely two successors coincide."""
        if not len(asked):
            return MESSAGES.empty_table()
        keys = received(asked, "keys", np.uint64)
        known, place, counts = distinct(keys, received(asked, "counts", np.uint64).astype(np.float64))
        context, _, mass, same = distinct(*(received(reports, *x) for x in (("keys", np.uint64), ("counts", np.uint64), ("extra", np.float32))))
        weight, rate = np.zeros(len(known), np.uint64), np.zeros(len(known), np.float16)
        at = np.searchsorted(known, context)
        weight[at] = mass
        rate[at] = same / np.maximum(1, counts[at] * (counts[at] - 1))
        return answers(STATES, asked, weight[place], rate[place])

    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({name: [] for name in SCORE_NAMES})
        _, trained, column = parts(texts)
        own = listed(column, trained, repeated(told))
        counts = answered(told, COUNTS, "counts", np.uint64).astype(np.float64)
        weight = answered(told, STATES, "counts", np.uint64).astype(np.float64)
        rate = answered(told, STATES, "extra", np.float16).astype(np.float64)
        row, seen = own.row, counts[own.ending[0]]
        general = (seen + 1) / (total + vocabulary + 1)
        chance = general.copy()
        usual = np.full(len(row), coincide)
        for states, longer_ones in zip(own.ending, own.ending[1:]):
            later = np.flatnonzero((row[1:] == row[:-1]) & (states[:-1] >= 0)) + 1
            state = states[later - 1]
            kept = (weight[state] > 0) & (rate[state] >= DIVERGENCE * usual[later])
            usual[later] = rate[state]
            later, state = later[kept], state[kept]
            end = longer_ones[later]
            again = np.where(end >= 0, np.maximum(counts[end] - 1, 0), 0)
            chance[later] = (again + (counts[state] - weight[state]) * chance[later]) / counts[state]
        add = lambda values: np.bincount(row, values, minlength=len(texts))
        return pa.table(dict(zip(SCORE_NAMES, (
            texts["_key"], pa.array(~trained), add(None).astype(np.int64), add(seen > 0).astype(np.int64),
            np.full(len(texts), total, np.int64), add(np.log10(general)), add(np.log10(chance))))))

    chunks = source.groupBy("chunk")
    marks = chunks.applyInArrow(send_pairs, MESSAGE).groupBy("bucket").applyInArrow(mark_pairs, MESSAGE)
    asked = chunks.cogroup(marks.groupBy("chunk")).applyInArrow(ask, MESSAGE).groupBy("bucket")
    told = marks.unionByName(asked.applyInArrow(answer_counts, MESSAGE))
    reports = chunks.cogroup(told.groupBy("chunk")).applyInArrow(report, MESSAGE)
    states = asked.cogroup(reports.groupBy("bucket")).applyInArrow(answer_states, MESSAGE)
    return chunks.cogroup(told.unionByName(states).groupBy("chunk")).applyInArrow(score, SCORES)
