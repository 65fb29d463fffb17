"""The training-data operators with production settings, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstar.llm.best_fit_packing import pack_documents
from jobstar.llm.exact_dedup import find_copies
from jobstar.llm.grid_order_join import link_vectors
from jobstar.llm.line_dedup import dedup_lines
from jobstar.llm.ngram_join import join_documents
from jobstar.llm.quality_rules import judge_documents
from jobstar.llm.secret_scans import scan_documents
from jobstar.llm.sentence_pieces import encode_documents
from jobstar.llm.substring_dedup import dedup_passages
from jobstar.llm.suffix_array_dedup import dedup_strings
from jobstar.llm.suffix_tree_scores import score_documents
from jobstar.session import ship_package

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that another document keeps."""
    return dedup_lines(table(spark, folder, "documents")).select("doc_id", "line_counts.*", "text")


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every token piece of every document with its training sequence and place there."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file(WORD_TOKENIZER))


def secret_scans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts, a digest of the plain ones, and the spans of all."""
    found = scan_documents(table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.array_join("base", ","), 256).alias("base_sha256"),
                        F.array_join("spans", ",").alias("spans"))


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Number of links and component of every embedding."""
    return link_vectors(table(spark, folder, "embeddings"))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return join_documents(table(spark, folder, "documents"))


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes that repeat elsewhere, and a digest of the rest."""
    found = dedup_strings(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words of passages that an earlier document has, and a digest of the rest."""
    found = dedup_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def held_out(key: Column) -> Column:
    """One document in seven, by the checksum of its key."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(7)) == 2


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model of the documents that are not held out."""
    return score_documents(table(spark, folder, "documents"), held_out)


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return encode_documents(table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and verdict of every document."""
    return judge_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of those with equal text stays."""
    found = find_copies(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("sha256")).alias("text_sha256"))


def run_columns(found: DataFrame) -> DataFrame:
    """Per document: number of periodic runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return (found.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.start")).alias("start"), F.col("_longest.length"),
                    (-F.col("_longest.period")).alias("period"),
                    F.floor(1000 * F.col("_longest.length") / -F.col("_longest.period")).cast("long").alias("exponent_milli"),
                    F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))
