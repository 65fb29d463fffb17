"""From raw documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.llm.best_fit_packing import pack_documents
from jobstar.llm.line_dedup import dedup_lines
from jobstar.llm.ngram_join import join_documents
from jobstar.llm.quality_rules import fit_ratios, verdict_column
from jobstar.llm.queries import WORD_TOKENIZER, tokenizer_file
from jobstar.llm.secret_scans import scan_column
from jobstar.session import materialize, ship_package

#: Near duplicates share this percentage of their sets of so many consecutive words.
NEAR_WORDS, NEAR_PERCENT = 5, 80


def _with_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text and its length, and no further columns."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept. Null and very short texts go."""
    ship_package(spark)
    ratios = fit_ratios(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.withColumn("_verdict", verdict_column(F.col("text"), ratios)).where("_verdict.kept").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without runs of lines that another one keeps; a text can become empty."""
    found = dedup_lines(docs, counts="_line_counts")
    return _with_text(found, F.col("text")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest key, of each group of near duplicates."""
    ship_package(spark)
    groups = join_documents(docs, size=NEAR_WORDS, percent=NEAR_PERCENT)
    gone = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a placeholder for every secret."""
    ship_package(spark)
    found = docs.withColumn("_redacted", scan_column(F.col("text"))["redacted"])
    return _with_text(found, F.coalesce("_redacted", "text")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    ship_package(spark)
    return pack_documents(docs, tokenizer_file(WORD_TOKENIZER))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each one's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
