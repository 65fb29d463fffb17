"""Link vectors of high cosine similarity by an epsilon grid order join.

Unit vectors are sorted by their grid cells on the leading principal directions, with cells as
wide as the largest distance of a linked pair, and cut into blocks. Intervals of the sequence
are joined recursively: a pair of intervals whose bounding boxes lie too far apart is dropped,
any other is split in halves, down to pairs of blocks. Those are compared as matrices. Every
task reads the blocks it compares from where they were written once, so no vector is copied
for each of its partners.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobstar.plans.graph import connected_components
from jobstar.session import materialize

COSINE = 0.95
#: Principal directions that order the vectors and bound their distances.
LEADING = 6
#: The directions only steer the pruning; they are taken from at most this many vectors.
FITTED = 10_000
BLOCK = 2048
#: Half width of the band around the threshold in which single precision does not decide.
UNSURE = 1e-4


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def stored_type(classes: DataFrame) -> type:
    """The type in which blocks hold the components of vectors, without loss."""
    return np.float32 if classes.schema["vector"].dataType.elementType == T.FloatType() else np.float64


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def ordered_blocks(classes: DataFrame, width: int, cosine: float) -> DataFrame:
    """Blocks of the grid order: ``block`` number, corner arrays ``low`` and ``high``, and the packed rows."""
    reach, kind = float(np.sqrt(2 - 2 * cosine)), stored_type(classes)
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(FITTED).select("vector").toArrow()
    axes = np.linalg.svd(unit(matrix(sample["vector"].combine_chunks(), width)), full_matrices=False)[2][:LEADING].T

    def cells(vectors: pa.Array) -> pa.Array:
        place = np.floor(unit(matrix(vectors, width)) @ axes / reach).astype(np.int32)
        return pa.FixedSizeListArray.from_arrays(pa.array(place.ravel()), place.shape[1]).cast(pa.list_(pa.int32()))

    def pack(batches):
        number = 0
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                vectors = matrix(part.column("vector"), width)
                place = unit(vectors) @ axes
                yield pa.RecordBatch.from_pylist([{
                    "part": TaskContext.get().partitionId(), "number": number, "low": place.min(axis=0).tolist(), "high": place.max(axis=0).tolist(),
                    "nodes": part.column("node").to_numpy().tobytes(), "sizes": part.column("size").to_numpy().tobytes(), "vectors": vectors.astype(kind).tobytes()}],
                    pa.schema([("part", pa.int32()), ("number", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                               ("nodes", pa.binary()), ("sizes", pa.binary()), ("vectors", pa.binary())]))
                number += 1

    ranges = max(1, min(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), classes.count() // (4 * BLOCK)))
    packed = materialize(classes.withColumn("cell", F.arrow_udf(cells, "array<int>")("vector"))
                         .repartitionByRange(ranges, "cell", "node").sortWithinPartitions("cell", "node").select("node", "size", "vector")
                         .mapInArrow(pack, "part int, number int, low array<double>, high array<double>, nodes binary, sizes binary, vectors binary"), "grid-blocks")
    before, shift = 0, []
    for part, count in sorted(packed.groupBy("part").count().collect()):  # one row per partition
        shift.append((part, before))
        before += count
    shifts = classes.sparkSession.createDataFrame(shift or [(0, 0)], "part int, shift int")
    return packed.join(F.broadcast(shifts), "part").withColumn("block", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def near_blocks(blocks: DataFrame, cosine: float) -> DataFrame:
    """``left`` and ``right`` block numbers that can hold linked vectors, found from the whole sequence downwards."""
    boxes = blocks.select("block", "low", "high")
    count = boxes.count()
    levels = max(0, count - 1).bit_length()
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "left int, right int")

    def corner(name: str, use) -> Column:
        return F.array(*[use(F.get(name, F.lit(i))) for i in range(LEADING)])

    for level in range(levels, -1, -1):
        if level < levels:
            halves = F.explode(F.array(*[F.struct((2 * F.col("left") + i).alias("left"), (2 * F.col("right") + j).alias("right")) for i in (0, 1) for j in (0, 1)]))
            pairs = pairs.select(halves.alias("_pair")).select("_pair.*").where("left <= right")
        box = boxes.groupBy(F.shiftright("block", level).alias("interval")).agg(corner("low", F.min).alias("low"), corner("high", F.max).alias("high"))
        gap = F.aggregate(F.arrays_zip("low", "high", "low2", "high2"), F.lit(0.0), lambda total, x: total + F.pow(
            F.greatest(F.lit(0.0), x["low"] - x["high2"], x["low2"] - x["high"]), F.lit(2)))
        pairs = (pairs.join(box.withColumnRenamed("interval", "left"), "left")
                 .join(box.toDF("right", "low2", "high2"), "right").where(F.coalesce(gap, F.lit(0.0)) <= 2 - 2 * cosine + 1e-9).select("left", "right"))
    return pairs


def compare(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which pairs of unit vectors reach the cosine, decided in double precision."""
    near = a.astype(np.float32) @ b.astype(np.float32).T
    linked = near >= cosine
    for i in np.flatnonzero((np.abs(near - cosine) < UNSURE).any(axis=1)):
        at = np.flatnonzero(np.abs(near[i] - cosine) < UNSURE)
        linked[i, at] = (b[at] * a[i]).sum(axis=1) >= cosine
    return linked


def block_links(row: dict, cosine: float, width: int, kind: type) -> pa.Table:
    """For linked vectors of one pair of blocks: how many vectors they link with there, and the
    smallest node that the links of this pair of blocks reach."""
    read = lambda name, kind: np.frombuffer(row[name], kind)
    (a, b), same = (unit(read(n, kind).astype(np.float64).reshape(-1, width)) for n in ("vectors", "vectors2")), row["left"] == row["right"]
    nodes, others, sizes, theirs = read("nodes", np.int64), read("nodes2", np.int64), read("sizes", np.int64), read("sizes2", np.int64)
    linked = compare(a, b, cosine)
    if same:
        np.fill_diagonal(linked, False)
    up, down = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked = linked[np.ix_(up, down)]
    root, other = nodes[up].copy(), others[down].copy()
    most = np.iinfo(np.int64).max
    while len(up):
        reach = np.minimum(other, np.where(linked, root[:, None], most).min(axis=0))
        back = np.minimum(root, np.where(linked, reach[None, :], most).min(axis=1))
        if (reach == other).all() and (back == root).all():
            break
        root, other = back, reach
    left = pa.table({"node": nodes[up], "links": linked @ theirs[down], "root": root})
    return left if same else pa.concat_tables([left, pa.table({"node": others[down], "links": sizes[up] @ linked, "root": other})])


def link_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row of ``vectors``.

    Null and zero vectors and those with null or non-finite components link with nothing. Vectors
    are compared with all others of their length, one length after another; there is one per
    model that made them. Equal vectors are compared as one and counted as many. A component is
    named by its smallest key, whose row is kept. Rows with equal keys are one vector to the
    graph and are returned each.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    fit = F.coalesce(usable(F.col("vector")), F.lit(False)) & F.col("vec_id").isNotNull()
    good = rows.where(fit)
    classes = materialize(good.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("size")), "vector-classes")
    alone = lambda those: those.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    widths = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    if not widths:
        return alone(rows)
    links = reduce(DataFrame.unionByName, [links_of_length(classes.where(F.size("vector") == width), width, cosine) for width in widths])
    groups = connected_components(links.select("node", "root"), "node", "root")
    found = (classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    joined = good.join(found, "vector").select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return joined.unionByName(alone(rows.where(~fit)))


def links_of_length(classes: DataFrame, width: int, cosine: float) -> DataFrame:
    """``node``, its ``links`` and a ``root`` that they reach, per pair of blocks of distinct vectors with ``width`` components."""
    blocks, kind = ordered_blocks(classes, width, cosine), stored_type(classes)
    partners = near_blocks(blocks, cosine).groupBy("left").agg(F.collect_list("right").alias("partners"))  # numbers of blocks only
    held = blocks.select("block", "nodes", "sizes", "vectors")

    def link(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield from block_links(batch.slice(i, 1).to_pylist()[0], cosine, width, kind).to_batches()

    met = (held.withColumnRenamed("block", "left").join(F.broadcast(partners), "left").hint("shuffle_replicate_nl")
           .join(held.toDF("right", "nodes2", "sizes2", "vectors2"), F.array_contains("partners", F.col("right"))).drop("partners"))
    return materialize(met.mapInArrow(link, "node long, links long, root long"), "vector-links")
