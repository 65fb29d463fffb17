"""Join documents whose sets of word n-grams are alike, by parity sketches.

Documents with equal sets are one node. A node's n-grams are dealt into parts by hash, and
the XOR of the hashes in each part forms its parity sketch. An n-gram that only one of two
sets has changes one part, so the number of differing parts never exceeds the symmetric
difference. Nodes are sketched per size band with more parts than a qualifying pair can
differ in. Such a pair agrees in so many parts that both can leave out those with the fewest
n-grams, such as empty ones, which unrelated texts share; an equality join finds it by the others. Candidates meet at
the first member of their group, where bit sketches, one parity bit per part of the hash
range, rule out most pairs. What the sketches leave connected is a family. Each document's
n-grams are sent to its family once, and links are decided there on the n-grams themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.llm.arrays import RangeHash, lower_ascii, member, mix, slices, utf8, windows, words
from jobstar.llm.packed import squeeze, unpacked
from jobstar.plans.graph import connected_components
from jobstar.session import materialize

NGRAM = 4
PERCENT = 85
BAND = 1.5
#: One part more than the parts that a pair can differ in is sent. So many others for each of these are left out.
SPARE = 0.5
#: Members of a group that one task compares at a time, by their sketches and by their n-grams.
BLOCK, SET_BLOCK = 20_000, 2_000


def ngram_sets(texts: pa.Array, size: int):
    """For slices of rows: first row, last row, and row and hash of each distinct n-gram, sorted by both.

    Letters A-Z are folded. A text with fewer than ``size`` words has its whole sequence as only n-gram.
    """
    data, offsets = utf8(texts)
    for low, high in slices(offsets):
        part, ends = lower_ascii(data[offsets[low]:offsets[high]]), offsets[low:high + 1] - offsets[low]
        found = words(part, ends)
        hashes = RangeHash(part).of(found.start, found.end)
        first, grams = windows(hashes, found.row, size)
        begin = np.searchsorted(found.row, np.arange(high - low + 1))
        short = np.flatnonzero((np.diff(begin) > 0) & (np.diff(begin) < size))
        row = np.concatenate([found.row[first], short])
        grams = np.concatenate([grams, RangeHash(hashes).of(begin[short], begin[short + 1])])
        order = np.argsort(grams)
        order = order[np.argsort(row[order].astype(np.uint16 if high - low < 1 << 16 else np.int64), kind="stable")]
        row, grams = row[order], grams[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (grams[1:] != grams[:-1])
        yield low, high, row[new], grams[new]


def bit_sketch(grams: np.ndarray) -> bytes:
    """Parity of the number of n-grams in each of 256 or more equal parts of the hash range.

    A set of ``n`` gets between 2n and 4n bits. With fewer, sets that are alike but not enough to link
    pass too often, and chains of them grow into large families. Neighbouring bits of a longer sketch
    make up those of a shorter one.
    """
    bits = max(8, (2 * len(grams)).bit_length())
    return np.packbits(np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits) & 1).tobytes()


def set_digests(row: np.ndarray, grams: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of n-grams of each row and a hash of its whole set."""
    count = np.bincount(row, minlength=rows)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams))])
    stops = np.concatenate([[0], np.cumsum(count)])
    return count, mix(sums[stops[1:]] - sums[stops[:-1]] + count.astype(np.uint64))


def set_columns(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest``, a hash of the whole set, and its bit ``sketch``."""

    def run(texts: pa.Array) -> pa.Array:
        count, digest, sketches = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.uint64), []
        for low, high, row, grams in ngram_sets(texts, size):
            count[low:high], digest[low:high] = set_digests(row, grams, high - low)
            stops = np.concatenate([[0], np.cumsum(count[low:high])])
            sketches += [bit_sketch(grams[a:b]) for a, b in zip(stops[:-1], stops[1:])]
        return pa.StructArray.from_arrays([pa.array(count), pa.array(digest.view(np.int64)), pa.array(sketches, pa.binary())],
                                          names=["n_shingles", "digest", "sketch"])

    return (docs.select(F.col(key).alias("doc_id"), F.arrow_udf(run, "n_shingles long, digest long, sketch binary")(F.col(text)).alias("_set"))
            .select("doc_id", "_set.*"))


def band_starts(most: int) -> np.ndarray:
    starts = [1]
    while starts[-1] <= most:
        starts.append(max(starts[-1] + 1, int(np.ceil(starts[-1] * BAND))))
    return np.array(starts + [int(np.ceil(starts[-1] * BAND))], np.int64)


def sketch_keys(row: np.ndarray, grams: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and join key of each part of the parity sketches, for a node's own size band and,
    where a partner can be in the next larger band, for that one."""
    if not len(row):
        return row, grams
    count = np.bincount(row)
    starts = band_starts(int(count.max()))
    own = np.searchsorted(starts, count, side="right") - 1
    rows, keys = [], []
    for step in (0, 1):
        band = own + step
        differ = 2 * (starts[band + 1] - 1) * (100 - percent) // (100 + percent)
        takes = (count > 0) & (differ > 0) & ((step == 0) | (100 * count >= percent * starts[band]))
        spare = np.ceil(SPARE * differ).astype(np.int64)
        parts = np.where(takes, differ + 1 + spare, 0)
        begin = np.cumsum(parts) - parts
        chosen = takes[row]
        at = begin[row[chosen]] + (mix(grams[chosen]) % parts[row[chosen]].astype(np.uint64)).astype(np.int64)
        sketch = np.zeros(int(parts.sum()), np.uint64)
        np.bitwise_xor.at(sketch, at, grams[chosen])
        owner = np.repeat(np.arange(len(parts)), parts)
        place = (np.arange(len(sketch)) - begin[owner]).astype(np.uint64)
        key = mix(sketch + mix(place * np.uint64(256) + band[owner].astype(np.uint64)))
        # Equal parts have the same place in this order for every set, so of the parts that a pair
        # agrees in, both send the last one.
        order = np.lexsort((key, np.bincount(at, minlength=len(sketch)), owner))
        sends = order[np.arange(len(order)) - begin[owner] >= spare[owner]]
        keys.append(key[sends])
        rows.append(owner[sends])
    return np.concatenate(rows), np.concatenate(keys)


def candidate_stars(docs: DataFrame, text: str, key: str, size: int, percent: int) -> DataFrame:
    """``leader`` and ``member``: digests of sets that share a part of their sketches. All that share one have the same leader.

    A task sends its keys in one row per bucket. Documents with equal sets are one from the start,
    wherever they lie, so that the order of the rows doesn't matter.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches):
        owners, keys, seen = [], [], set()
        for batch in batches:
            for low, high, row, grams in ngram_sets(batch.column(0), size):
                count, digest = set_digests(row, grams, high - low)
                fresh = np.zeros(high - low, bool)
                for i in np.flatnonzero(count):
                    fresh[i] = digest[i] not in seen
                    seen.add(digest[i])
                chosen = fresh[row]
                owner, found = sketch_keys(row[chosen], grams[chosen], percent)
                owners.append(digest[owner])
                keys.append(found)
        if not keys:
            return
        owner, found = np.concatenate(owners), np.concatenate(keys)
        bucket = (found % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((owner, bucket))
        bucket, owner, found = bucket[order], owner[order], found[order]
        stops = np.searchsorted(bucket, np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(stops)):
            who, many = np.unique(owner[stops[b]:stops[b + 1]], return_counts=True)
            yield pa.RecordBatch.from_pylist([{"bucket": int(b), "docs": squeeze(who), "counts": squeeze(many.astype(np.uint32)),
                                               "keys": found[stops[b]:stops[b + 1]].tobytes()}],
                                             pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("keys", pa.binary())]))

    def meet(table: pa.Table) -> pa.Table:
        owner = np.repeat(unpacked(table, "docs", np.uint64), unpacked(table, "counts", np.uint32))
        found = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        order = np.argsort(found)
        owner, found = owner[order], found[order]
        first = np.flatnonzero(np.concatenate([[True], found[1:] != found[:-1]]))
        leader = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, len(found))))
        pairs = np.unique(np.stack([leader, owner])[:, leader != owner], axis=1)
        return pa.table({"leader": pairs[0].view(np.int64), "member": pairs[1].view(np.int64)})

    sent = docs.where(F.col(key).isNotNull()).select(text).mapInArrow(
        send, "bucket int, docs binary, counts binary, keys binary")
    return sent.groupBy("bucket").applyInArrow(meet, "leader long, member long").distinct()


def packed_sets(docs: DataFrame, text: str, key: str, size: int) -> DataFrame:
    """``node`` and its sorted n-gram hashes as bytes."""

    def run(texts: pa.Array) -> pa.Array:
        out = []
        for low, high, row, grams in ngram_sets(texts, size):
            begin = np.searchsorted(row, np.arange(high - low + 1))
            out += [grams[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:])]
        return pa.array(out, pa.binary())

    return docs.select(F.col(key).alias("node"), F.arrow_udf(run, "binary")(F.col(text)).alias("grams"))


def folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit words, all as short as the shortest."""
    least = min(map(len, sketches))
    rows = []
    for sketch in sketches:
        bits = np.frombuffer(sketch, np.uint8)
        if len(bits) > least:
            bits = np.packbits(np.bitwise_xor.reduce(np.unpackbits(bits).reshape(8 * least, -1), axis=1))
        rows.append(bits)
    return np.stack(rows).view(np.uint64)


def spanning_stars(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Index pairs that join the first member of each component with its others.

    Members link when their sketches allow it and, where ``sets`` are given, the n-grams confirm it.
    A member is compared only with those that no component holds yet.
    """
    rest, pool, found = np.arange(len(ids)), sketches, [np.empty((2, 0), np.int64)]
    while len(rest):
        root, rest, pool = rest[0], rest[1:], pool[1:]
        queue = [root]
        while queue and len(rest):
            at = queue.pop()
            differ = np.bitwise_count(pool ^ sketches[at]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * differ <= (100 - percent) * (sizes[rest] + sizes[at])
            if sets is not None:
                for i in np.flatnonzero(near):
                    common = int(member(sets[at], sets[rest[i]]).sum())
                    near[i] = 100 * common >= percent * (sizes[at] + sizes[rest[i]] - common)
            if near.any():
                queue.extend(rest[near])
                found.append(np.stack([np.full(near.sum(), root), rest[near]]))
                rest, pool = rest[~near], pool[~near]
    return np.concatenate(found, axis=1)


def linked_members(groups: DataFrame, facts: DataFrame, percent: int, size: int) -> DataFrame:
    """``a`` and ``b``: pairs with the same components as all links inside the ``groups``.

    ``groups`` has a ``leader`` and each other ``node`` once. ``facts`` has a node's ``n_shingles`` and
    ``sketch``, or its ``grams``, which decide exactly. A group of more than ``size`` members is dealt
    into blocks that all hold the leader; members that did not reach it there visit every block.
    """
    exact = "grams" in facts.columns
    sized = groups.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))
    numbers = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    place = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    held = (groups.join(sized, "leader").select("leader", "node", place("blocks").alias("block"))
            .unionByName(sized.select("leader", F.col("leader").alias("node"), numbers("blocks").alias("block"))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        ids, sets = table["node"].to_numpy(), None
        if exact:
            sets = [np.frombuffer(grams, np.uint64) for grams in table["grams"].to_pylist()]
            sizes, sketches = np.array([len(grams) for grams in sets]), folded([bit_sketch(grams) for grams in sets])
        else:
            sizes, sketches = table["n_shingles"].to_numpy(), folded(table["sketch"].to_pylist())
        a, b = ids[spanning_stars(ids, sizes, sketches, sets, percent)]
        return pa.table({"a": a[a != b], "b": b[a != b]})

    def meet(members: DataFrame) -> DataFrame:
        return members.join(facts, "node").groupBy("leader", "block", "visit").applyInArrow(compare, "a long, b long")

    first = meet(held.withColumn("visit", F.lit(0).cast("long")))
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return first
    first = materialize(first, "ngram-links")
    far = groups.join(large, "leader").join(first.toDF("leader", "node"), ["leader", "node"], "left_anti")
    visits = far.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / size).alias("visits"))
    hosts = held.join(visits, "leader").select("leader", "node", "block", numbers("visits").alias("visit"))
    guests = far.join(visits, "leader").select("leader", "node", numbers("blocks").alias("block"), place("visits").alias("visit"))
    return first.unionByName(meet(hosts.unionByName(guests)))


def join_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", size: int = NGRAM, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, per row of ``docs``.

    Two documents link when ``100 * common >= percent * union`` over their sets of ``size``
    consecutive words. Texts without words (also null ones) have empty sets and link with
    nothing. Rows with a null key form no link; their component is null. Rows with equal keys
    are one document to the graph.
    """
    sets = materialize(set_columns(docs, text, key, size), "ngram-sets")
    filled = sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("node"))
    node_of = filled.select("doc_id", "digest").distinct().join(classes, "digest").select("doc_id", "node")
    found = candidate_stars(docs, text, key, size, percent)
    stars = materialize(found.join(classes.toDF("leader", "_leader"), "leader").join(classes.toDF("member", "_member"), "member")
                        .select(F.col("_leader").alias("leader"), F.col("_member").alias("member")), "ngram-stars")
    nodes = (filled.join(classes, "digest").where("doc_id = node").select("node", "n_shingles", "sketch").dropDuplicates(["node"]))
    possible = linked_members(stars.toDF("leader", "node"), nodes, percent, BLOCK)
    families = materialize(connected_components(possible, "a", "b"), "ngram-families")
    sets_of = packed_sets(docs.select(key, text).join(families.select(F.col("node").alias("_node")), F.col(key) == F.col("_node"), "left_semi"), text, key, size)
    members = families.where("node != component").select(F.col("component").alias("leader"), "node")
    links = linked_members(members, materialize(sets_of.dropDuplicates(["node"]), "ngram-hashes"), percent, SET_BLOCK)
    same = node_of.where("doc_id != node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    groups = connected_components(links.unionByName(same), "a", "b")
    return (sets.join(groups, sets["doc_id"] == groups["node"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
