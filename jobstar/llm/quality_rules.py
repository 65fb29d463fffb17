"""Keep or reject documents by their resemblance to a trusted part of the corpus.

Words and word pairs are hashed into a fixed number of buckets. Two multinomials over the
buckets, one of trusted documents and one of the whole corpus, give each n-gram a
log-likelihood ratio. The mean ratio of a document's n-grams is compared with a fixed
threshold, after plain counting rules that reject very short and very repetitive texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstar.llm.arrays import RangeHash, covered, lower_ascii, mix, repeated, slices, table, utf8, windows, words

BUCKETS = 1 << 16
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Mean log-likelihood ratio per n-gram under which a document is rejected.
THRESHOLD = -0.3
#: At most this many trusted documents are used to fit the trusted multinomial.
MAX_TRUSTED = 20_000

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
VERDICT_TYPE = ", ".join(f"{name} long" for name in COUNTS) + ", ratio double, base_failed boolean, kept boolean"


def ngram_buckets(data: np.ndarray, found) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and every pair of neighbouring words, letters A-Z folded."""
    hashes = RangeHash(lower_ascii(data)).of(found.start, found.end)
    pairs = np.flatnonzero(found.row[1:] == found.row[:-1])
    both = mix(hashes[pairs] * np.uint64(3) + hashes[pairs + 1])
    return (np.concatenate([hashes, both]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([found.row, found.row[pairs]])


def _count_buckets(batches):
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        data, offsets = utf8(batch.column(0))
        trusted = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for low, high in slices(offsets):
            part = data[offsets[low]:offsets[high]]
            bucket, row = ngram_buckets(part, words(part, offsets[low:high + 1] - offsets[low]))
            total[0] += np.bincount(bucket[trusted[low:high][row]], minlength=BUCKETS)
            total[1] += np.bincount(bucket, minlength=BUCKETS)
    seen = np.flatnonzero(total[1])
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])],
                                     names=["bucket", "trusted", "everything"])


def fit_ratios(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
               max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """Log-likelihood ratio of every bucket.

    ``labels`` holds ``quality`` and ``toxic`` per ``key``. Documents of quality 1 that are
    not toxic are trusted; of more than ``max_trusted``, those with the smallest hashed key
    are taken, so their list can be broadcast. The corpus multinomial counts every document.
    The counts are one row per bucket, so the driver gets at most ``BUCKETS`` rows. Without
    any trusted document all ratios are 0.
    """
    trusted = (labels.where((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0) & F.col(key).isNotNull())
               .select(F.col(key).alias("_trusted")).distinct()
               .orderBy(F.xxhash64("_trusted"), "_trusted").limit(max_trusted))
    flagged = (docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
               .join(F.broadcast(trusted), F.col("_key") == F.col("_trusted"), "left")
               .select("_text", F.col("_trusted").isNotNull().alias("_flag")))
    rows = (flagged.mapInArrow(_count_buckets, "bucket long, trusted long, everything long")
            .groupBy("bucket").agg(F.sum("trusted"), F.sum("everything")).collect())
    counts = np.zeros((2, BUCKETS))
    for bucket, good, every in rows:
        counts[:, bucket] = good, every
    if not counts[0].sum():
        return np.zeros(BUCKETS)
    everything = (counts[1] + 1) / (counts[1] + 1).sum()
    # A small trusted part says little: what it lacks is filled up with the corpus distribution.
    trusted_part = (counts[0] + BUCKETS * everything) / (counts[0].sum() + BUCKETS)
    return np.log(trusted_part / everything)


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            again += line in seen
            seen.add(line)
    return again


def verdict_column(text: Column, ratios: np.ndarray, threshold: float = THRESHOLD) -> Column:
    """Struct of text counts, mean ratio, ``base_failed`` and ``kept`` for each text.

    A null or empty text has no words and is rejected. Every text is counted whole.
    """

    def judge(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        out = {name: np.zeros(len(texts), np.int64) for name in COUNTS}
        mean = np.zeros(len(texts))
        for low, high in slices(offsets):
            part, rows = data[offsets[low]:offsets[high]], high - low
            ends = offsets[low:high + 1] - offsets[low]
            found = words(part, ends)
            per_row = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[ends])
            in_word = ~table(b" \t\n\x0b\x0c\r")[part] & ((part & 0xC0) != 0x80)
            out["n_words"][low:high] = np.bincount(found.row, minlength=rows)
            out["word_chars"][low:high] = per_row(in_word)
            out["n_symbols"][low:high] = per_row(table(SYMBOLS)[part])
            hashes = RangeHash(part).of(found.start, found.end)
            first, five = windows(hashes, found.row, 5)
            again = first[repeated(mix(five + found.row[first].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))]
            out["n_repeat_words"][low:high] = np.bincount(found.row[covered(again, 5, len(hashes))], minlength=rows)
            bucket, row = ngram_buckets(part, found)
            mean[low:high] = np.bincount(row, ratios[bucket], minlength=rows) / np.maximum(1, np.bincount(row, minlength=rows))
        out["n_dup_lines"][:] = [repeated_lines(x.as_py() or "") for x in texts]
        failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
        arrays = [pa.array(out[name]) for name in COUNTS] + [pa.array(mean), pa.array(failed), pa.array(~failed & (mean >= threshold))]
        return pa.StructArray.from_arrays(arrays, names=[*COUNTS, "ratio", "base_failed", "kept"])

    return F.arrow_udf(judge, VERDICT_TYPE)(text)


def judge_documents(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Every row of ``docs`` as its key and verdict; repeated rows are judged alike, one by one."""
    ratios = fit_ratios(docs, labels, text, key)
    return (docs.select(F.col(key).alias("doc_id"), verdict_column(F.col(text), ratios, threshold).alias("_verdict"))
            .select("doc_id", "_verdict.*"))
