"""Incremental maintenance: keyed upsert without deletes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def repeated_keys(delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-null key values occurring more than once in ``delta``."""
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return delta.where(present).groupBy(*keys).count().where(F.col("count") > 1)


def check_unique_delta(delta: DataFrame, keys: Sequence[str]) -> None:
    """Reject a delta with repeated non-null keys: the upsert would keep both."""
    dup = repeated_keys(delta, keys).limit(1).collect()
    if dup:
        raise ValueError(f"delta holds repeated keys {list(keys)}: {dup[0].asDict()}")


def upsert(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace target rows whose key occurs in ``delta``, insert the rest, delete nothing.

    Keys compare with plain equality, so a null key part never matches: such target rows
    stay and such delta rows are inserted again.
    """
    delta_keys = delta.select(*keys).where(_all_not_null(keys)).distinct()
    kept = target.join(delta_keys, list(keys), "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def upsert_with_origin(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``upsert`` with an ``origin`` column telling which side each row came from."""
    return upsert(target.withColumn("origin", F.lit("target")),
                  delta.withColumn("origin", F.lit("delta")), keys)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
