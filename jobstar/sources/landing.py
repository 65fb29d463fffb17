"""Landing: rewrite single-document snapshots as JSON Lines folders.

An envelope file is one JSON document and cannot be split across tasks. Rewriting it as
a folder of JSON Lines part files, one posting per line with its array position ``pos``,
lets later scans split the work, and the folder's ``_SUCCESS`` marker (written by the
output committer after every part file) tells readers that the snapshot is complete.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.sources.raw import envelope_elements, envelope_status, typed_lines
from jobstar.sources.tables import new_version_folder, publish_versions


def _line(element: Column, pos: Column) -> Column:
    """The JSON object ``element`` on one line, with all of its fields and ``pos`` as the last one.

    Line breaks in JSON text stand only between its tokens. An element that is no object has no fields.
    """
    flat = F.trim(F.regexp_replace(element, r"[\r\n\t]", " "))
    fields = F.coalesce(F.regexp_extract(flat, r"(?s)^\{\s*(.*?)\s*\}$", 1), F.lit(""))
    return F.concat(F.lit("{"), fields, F.when(fields != "", F.lit(",")).otherwise(F.lit("")), F.lit('"pos":'), pos.cast("string"), F.lit("}"))


def land_envelopes(envelopes: DataFrame, root: str) -> tuple[str, list[str]]:
    """Write every usable envelope ``P.json`` as a folder ``P`` of a new landing version
    under ``root``; return that version's folder and the snapshot folders inside it.

    One job writes the lines of all snapshots. Their part files then move to the dated
    folders, and each folder gets its ``_SUCCESS`` marker last. A rerun writes a complete new
    version and publishes it in place of the previous one, so readers never see appended or
    mixed copies. An empty postings array gives a folder with only the marker; unusable
    envelopes write nothing.
    """
    spark = envelopes.sparkSession
    usable = [r["path"] for r in envelope_status(envelopes).where(F.col("reason").isNull()).select("path").collect()]
    version = new_version_folder(root)
    written = os.path.join(version, "_lines")
    name = F.md5(F.col("path"))
    (envelope_elements(envelopes).select(_line(F.col("element"), F.col("pos")).alias("value"), name.alias("snapshot"))
     .write.partitionBy("snapshot").text(written))
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(version).getFileSystem(spark._jsc.hadoopConfiguration())
    folders = []
    for source in sorted(usable):
        folder = source.removesuffix(".json")
        target, lines = path(os.path.join(version, folder)), path(os.path.join(written, f"snapshot={hashlib.md5(source.encode()).hexdigest()}"))
        files.mkdirs(target.getParent())
        if not (files.exists(lines) and files.rename(lines, target)):
            files.mkdirs(target)
        files.create(path(target, "_SUCCESS")).close()
        folders.append(folder)
    publish_versions(spark, root, {"": version})
    return version, folders


def read_landed(spark, root: str, folders: list[str]) -> DataFrame:
    """Read landed JSON Lines folders back: ``snapshot`` (folder relative to ``root``)
    and the posting fields with ``pos``."""
    if folders:
        lines = spark.read.text([os.path.join(root, f) for f in folders]).select("value", F.col("_metadata.file_path").alias("file"))
    else:
        lines = spark.createDataFrame([], "value string, file string")
    snapshot = F.regexp_extract("file", r"(raw/job_postings/\d{4}/\d{2}/\d{2}/\d{2}_\d{2}_\d{2})/[^/]*$", 1)
    return typed_lines(lines.select(snapshot.alias("snapshot"), "value"), "value", "snapshot")
