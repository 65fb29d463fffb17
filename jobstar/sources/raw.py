"""The raw bucket: classification of landed objects and the typed scan of snapshots.

Two layouts hold snapshots. An envelope is one JSON object whose ``postings`` array lists
the postings newest first; a JSON Lines folder holds one posting per line with its array
position ``pos`` and is complete once its ``_SUCCESS`` marker exists. Both are read with an
explicit schema, never by inference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobstar import schemas
from jobstar.functions.paths import (ENVELOPE_PATH, MARKER_PATH, OBJECT_TIME, PART_PATH,
                                     parent_folder, path_time)
from jobstar.sources.tables import RawTables

SCAN_COLUMNS = ["snapshot_ts", "pos", "source"] + schemas.POSTING_FIELDS


#: A body is parsed inside brackets: text after the document, or a second one, then shows.
ENVELOPES = T.ArrayType(T.StructType([f for f in schemas.ENVELOPE.fields if f.name != "_corrupt_record"]))


def _with_variants(kind: T.DataType) -> T.DataType:
    """``kind`` with every text read as a variant, so that a number is not taken for text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _with_variants(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_with_variants(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _without_variants(value: Column, kind: T.DataType) -> Column:
    """``value`` read as ``kind``; what is anything but text where text belongs is null, at any depth."""
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*[_without_variants(value[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda item: _without_variants(item, kind.elementType))
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")) if isinstance(kind, T.StringType) else value


TYPED_POSTING = _with_variants(schemas.POSTING)


def _only(docs: Column) -> Column:
    """The document of an array of one."""
    return F.get(F.filter(F.array(docs), lambda d: F.size(d) == 1), F.lit(0))[0]


def _wrapped(body: Column) -> Column:
    return F.concat(F.lit("["), body, F.lit("]"))


def typed_posting(element: Column, *more: T.StructField) -> Column:
    """The posting in a JSON text as a struct, after the fields ``more``; parts with the wrong type are null.

    The text is parsed as the only item of a list, so that whoever uses several of its fields doesn't parse it again.
    """
    plain = lambda p: F.struct(*[p[f.name].alias(f.name) for f in more], *[_without_variants(p[f.name], f.dataType).alias(f.name) for f in schemas.POSTING.fields])
    return F.get(F.transform(F.array(F.from_json(element, T.StructType([*more, *TYPED_POSTING.fields]))), plain), F.lit(0))


def envelope_status(envelopes: DataFrame) -> DataFrame:
    """Parse each envelope body once: ``path``, ``postings`` (elements as JSON text), ``reason``.

    reason is null for a usable snapshot (``{"postings": []}`` included), else ``empty``,
    ``not_json`` (the body does not parse) or ``no_postings`` (parsed, but without a
    non-null ``postings`` array). The second, schema-free parse only runs for bodies
    that did not fit the schema.
    """
    body = F.col("body")
    docs = F.col("docs")
    reason = (F.when(body.isNull() | (body == ""), F.lit("empty"))
              .when(docs.isNull() & F.try_parse_json(_wrapped(body)).isNull(), F.lit("not_json"))
              .when(F.size(docs) != 1, F.lit("not_json"))
              .when(F.get(docs, F.lit(0))["postings"].isNull(), F.lit("no_postings")))
    return (envelopes.select("path", "body", F.from_json(_wrapped(body), ENVELOPES).alias("docs"))
            .select("path", F.get("docs", F.lit(0))["postings"].alias("postings"), reason.alias("reason")))


def classify_landed(landed: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Classify every landed object as part of a valid snapshot or quarantined.

    kind: ``envelope``, ``part`` (a .json file directly inside a snapshot folder),
    ``marker`` (that folder's ``_SUCCESS``) or ``other``. reason: ``empty``, ``not_json``,
    ``no_postings`` for envelopes, ``incomplete`` for parts and markers of a folder
    without marker, ``unexpected`` for other objects; null when valid.
    """
    ts = path_time("path", OBJECT_TIME)
    path = F.col("path")
    kind = (F.when(path.rlike(ENVELOPE_PATH) & ts.isNotNull(), F.lit("envelope"))
            .when(path.rlike(PART_PATH) & ts.isNotNull(), F.lit("part"))
            .when(path.rlike(MARKER_PATH) & ts.isNotNull(), F.lit("marker"))
            .otherwise(F.lit("other")))
    objects = landed.select("path", "modified_at", "size_bytes", kind.alias("kind"), ts.alias("snapshot_ts"))
    snapshot = (F.when(F.col("kind") == "envelope", F.regexp_replace("path", r"\.json$", ""))
                .when(F.col("kind").isin("part", "marker"), parent_folder("path")))
    objects = objects.withColumn("snapshot", snapshot)
    complete = (objects.where(F.col("kind") == "marker")
                .select(F.col("snapshot").alias("complete_folder")).distinct())
    bodies = envelope_status(envelopes).select(F.col("path").alias("env_path"),
                                               F.col("reason").alias("body_reason"),
                                               F.lit(True).alias("has_body"))
    joined = (objects
              .join(bodies, objects["path"] == bodies["env_path"], "left")
              .join(complete, objects["snapshot"] == complete["complete_folder"], "left"))
    kind_c = F.col("kind")
    reason = (F.when(kind_c == "envelope",
                     F.when((F.col("size_bytes") == 0) | F.col("has_body").isNull(), F.lit("empty"))
                     .otherwise(F.col("body_reason")))
              .when(kind_c.isin("part", "marker"),
                    F.when(F.col("complete_folder").isNull(), F.lit("incomplete")))
              .otherwise(F.lit("unexpected")))
    return joined.select("path", "kind", "snapshot", "snapshot_ts", reason.isNull().alias("valid"),
                         reason.alias("reason"), "modified_at")


def valid_snapshots(catalog: DataFrame) -> DataFrame:
    """One row per valid snapshot: ``snapshot_path`` (envelope path, or folder without
    trailing slash), ``snapshot_ts``, ``layout`` and ``arrived_at`` (modification time of
    the envelope or of the folder's marker)."""
    is_envelope = F.col("kind") == "envelope"
    usable = catalog.where(F.col("valid") & F.col("kind").isin("envelope", "marker"))
    return usable.select(F.when(is_envelope, F.col("path")).otherwise(F.col("snapshot")).alias("snapshot_path"),
                         "snapshot_ts",
                         F.when(is_envelope, F.lit("envelope")).otherwise(F.lit("jsonl")).alias("layout"),
                         F.col("modified_at").alias("arrived_at"))


def envelope_elements(envelopes: DataFrame, *more: Column) -> DataFrame:
    """``path``, ``more`` columns of the envelope, ``pos`` and ``element``, the JSON text of every element of a usable envelope's postings.

    Only a document with a postings array yields elements. The outer explode keeps the
    optimizer from inferring a filter on the parsed array, which it would push below the
    projection and so parse every multi-megabyte body again; rows without an element
    are dropped after the explode instead.
    """
    parsed = envelopes.select("path", *more, _only(F.from_json(_wrapped(F.col("body")), ENVELOPES))["postings"].alias("postings"))
    return (parsed.select(*parsed.columns[:-1], F.posexplode_outer("postings").alias("pos", "element"))
            .where(F.col("pos").isNotNull()).withColumn("pos", F.col("pos").cast("long")))


def envelope_postings(envelopes: DataFrame) -> DataFrame:
    """Postings of every usable envelope, one row per array element, in array order.

    Each element is parsed on its own with the posting schema, so a field of the wrong
    type (``seniority`` as plain text, ``salary.from`` as text) reads as null while the
    rest of the posting is kept. Non-ASCII text is decoded whatever its escaping.
    """
    parsed = (envelope_elements(envelopes, path_time("path").alias("snapshot_ts")).where(F.col("snapshot_ts").isNotNull())
              .select(F.col("path").alias("snapshot_path"), "snapshot_ts", "pos", F.col("path").alias("source"),
                      typed_posting(F.col("element")).alias("p")))
    return parsed.select("snapshot_path", "snapshot_ts", "pos", "source", "p.*")


def typed_lines(lines: DataFrame, line: str, *keep: str) -> DataFrame:
    """``keep``, ``pos`` and the posting fields of JSON Lines texts in column ``line``."""
    return lines.select(*keep, typed_posting(F.col(line), T.StructField("pos", T.LongType())).alias("p")).select(*keep, "p.*")


def complete_folders(landed: DataFrame) -> DataFrame:
    """JSON Lines snapshot folders whose ``_SUCCESS`` marker has landed, with their time.

    The time is parsed once per folder here, not once per posting row.
    """
    return (landed.where(F.col("path").rlike(MARKER_PATH))
            .select(parent_folder("path").alias("folder")).distinct()
            .withColumn("snapshot_ts", path_time("folder"))
            .where(F.col("snapshot_ts").isNotNull()))


def jsonl_postings(postings: DataFrame, landed: DataFrame, distinct: bool = True) -> DataFrame:
    """Rows of complete JSON Lines folders; with ``distinct`` a part file written twice
    counts once (rows equal in ``source_file`` and ``pos`` are copies)."""
    rows = postings.withColumn("folder", parent_folder("source_file"))
    # One row per complete folder: a small side that adaptive execution broadcasts.
    rows = rows.join(complete_folders(landed), "folder")
    if distinct:
        rows = rows.dropDuplicates(["source_file", "pos"])
    return rows.select(F.col("folder").alias("snapshot_path"), "snapshot_ts",
                       F.col("pos").cast("long").alias("pos"), F.col("source_file").alias("source"),
                       *[F.col(f) for f in schemas.POSTING_FIELDS])


def only_snapshots(tables: RawTables, snapshots: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Envelopes, postings and listed objects that can belong to the given ``snapshot_path``s.

    Paths are dated. So the range from the first to the last of them is pushed into the scans,
    however many there are, and files of other times are not read. Bodies of other envelopes in
    that range are left out before anything is parsed.
    """
    first, last = snapshots.agg(F.min("snapshot_path"), F.max("snapshot_path")).first()
    within = lambda column: F.col(column).between(F.lit(first), F.lit(f"{last}0"))  # "0" follows "/"
    paths = snapshots.select(F.col("snapshot_path").alias("_path")).distinct()
    envelopes = tables.envelopes.where(within("path")).join(paths, F.col("path") == F.col("_path"), "left_semi")
    landed = tables.landed_files.where(within("path")).join(paths, parent_folder("path") == F.col("_path"), "left_semi")
    return envelopes, tables.postings.where(within("source_file")), landed


def posting_rows(tables: RawTables, distinct: bool = True, only: DataFrame | None = None) -> DataFrame:
    """Every posting of every usable snapshot of both layouts, typed and with lineage.

    Columns: snapshot_path, snapshot_ts, pos, source and the posting fields. With
    ``distinct=False`` copies of a JSON Lines row are left for a later aggregation to
    collapse, which saves a shuffle when one follows anyway. ``only`` restricts the scan
    to the snapshots in its column ``snapshot_path``.
    """
    envelopes, postings, landed = only_snapshots(tables, only) if only is not None else (tables.envelopes, tables.postings, tables.landed_files)
    return envelope_postings(envelopes).unionByName(jsonl_postings(postings, landed, distinct))


def raw_snapshot_scan(tables: RawTables) -> DataFrame:
    """One typed row per posting of every valid snapshot, with time, position and source."""
    return posting_rows(tables).select(*SCAN_COLUMNS)
