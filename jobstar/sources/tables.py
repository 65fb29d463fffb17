"""The input tables of the warehouse and plain Parquet table I/O."""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RawTables:
    """The landed raw layer.

    postings       rows of the JSON Lines part files, one per posting (largest input)
    envelopes      single-document snapshot files: ``path`` and whole ``body`` text
    landed_files   listing of the raw bucket: ``path``, ``modified_at``, ``size_bytes``
    load_runs      the loader's run log
    dictionary     location of the stored requirement dictionary (may not exist)
    categories     location of the requested categories table
    """

    spark: SparkSession
    folder: str

    def table_path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name))

    @property
    def postings(self) -> DataFrame:
        return self.read("postings")

    @property
    def envelopes(self) -> DataFrame:
        return self.read("envelopes")

    @property
    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    @property
    def load_runs(self) -> DataFrame:
        return self.read("load_runs")

    @property
    def requested_categories(self) -> DataFrame:
        return self.read("requested_categories")

    @property
    def dictionary_path(self) -> str:
        return self.table_path("requirement_dictionary")


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return RawTables(spark, folder.rstrip("/"))


def read_optional(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table; a table that does not exist reads as empty with ``schema``.

    Any other failure (unreadable files, wrong format) is raised, so that a damaged table
    is never mistaken for a missing one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


VERSION_LOG = "key string, seq long, folder string"


def version_log(spark: SparkSession, root: str) -> DataFrame:
    """Every published folder under ``root``: its ``key``, ``seq`` (equal for what was published together) and ``folder``."""
    try:
        return spark.read.schema(VERSION_LOG).json(os.path.join(root, "commits"))
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], VERSION_LOG)
        raise


def new_version_folder(root: str) -> str:
    """A folder for the next version of the table at ``root``; nothing exists there yet."""
    return os.path.join(root, "data", uuid.uuid4().hex)


def publish_versions(spark: SparkSession, root: str, folders: dict[str, str]) -> int:
    """Make each folder the newest version of its key, all at once; return their common ``seq``.

    The records go into one file that appears whole or not at all, so a failure before that
    leaves every previous version as it was.
    """
    seq = version_log(spark, root).agg(F.coalesce(F.max("seq"), F.lit(0))).collect()[0][0] + 1
    records = spark.createDataFrame([(key, seq, folder) for key, folder in folders.items()], VERSION_LOG)
    records.coalesce(1).write.mode("append").json(os.path.join(root, "commits"))
    return seq


def write_version(df: DataFrame, root: str, key: str = "") -> str:
    """Write ``df`` as a new version of the table at ``root`` and publish it; return its folder.

    The data goes to a new folder (nothing existing is touched), then one commit record is
    appended. Readers see only the newest version per ``key``, so a rewrite replaces the
    previous contents for every reader without deleting files.
    """
    folder = new_version_folder(root)
    df.write.mode("errorifexists").parquet(folder)
    publish_versions(df.sparkSession, root, {key: folder})
    return folder


def latest_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The newest published folder of every key."""
    newest = version_log(spark, root).groupBy("key").agg(F.max_by("folder", "seq").alias("folder"))
    return {r["key"]: r["folder"] for r in newest.orderBy("key").collect()}


def read_folders(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    """Parquet folders as one table (empty with ``schema`` when there are none)."""
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_versioned(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest version of every key of a versioned table (empty with ``schema``)."""
    return read_folders(spark, list(latest_folders(spark, root).values()), schema)


def replace_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Replace the named tables under ``root`` together and return what this call wrote.

    All of them are written before any is published, so readers never see tables of two
    calls side by side, and a failure leaves the previous ones whole.
    """
    folders = {}
    for name, df in tables.items():
        folders[name] = new_version_folder(root)
        df.write.mode("errorifexists").parquet(folders[name])
    spark = next(iter(tables.values())).sparkSession
    publish_versions(spark, root, folders)
    return {name: spark.read.schema(df.schema).parquet(folders[name]) for name, df in tables.items()}


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Replace the table at ``root`` by ``df`` and return what this call wrote."""
    return replace_tables({"": df}, root)[""]
