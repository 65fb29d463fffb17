"""Surrogate keys and numeric coercion of stored ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Text that stands for a null part inside a hashed key.
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"
# Separator between the parts of a hashed key.
KEY_SEPARATOR = "-"


def number_text(c: Column) -> Column:
    """A number as plain decimal text without trailing zeros (``15000``, ``12345.5``).

    Going through ``decimal(38,6)`` avoids the exponent form Spark prints for large
    doubles (``1.0E7``); staging rounds salaries to six places so nothing is lost.
    """
    as_text = c.try_cast("decimal(38,6)").cast("string")
    return F.regexp_replace(as_text, r"\.?0+$", "")


def key_part(c: Column, numeric: bool) -> Column:
    text = number_text(c) if numeric else c.cast("string")
    return F.coalesce(text, F.lit(NULL_KEY_PART))


def surrogate_key(parts: Sequence[tuple[Column, bool]]) -> Column:
    """Lower-hex MD5 of the parts as text joined by ``-``; a null part is a fixed token.

    Each part is ``(column, is_numeric)``. Equal tuples give equal keys; a ``-`` inside
    a text part can make two different tuples collide.
    """
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[key_part(c, n) for c, n in parts]))


def surrogate_key_of(df: DataFrame, columns: Sequence[str]) -> Column:
    """``surrogate_key`` over named columns of ``df``, numeric-ness taken from its schema."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return surrogate_key([(F.col(c), isinstance(types[c], NumericType)) for c in columns])


def coerce_id(c: Column | str) -> Column:
    """Stored text id to a whole number: outer white space ignored, ``12.0`` is 12,
    anything else (``x``, ``n/a``, empty, ``3.5``) is null."""
    col = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+(\.0*)?$"), F.regexp_replace(trimmed, r"\..*$", "").try_cast("long"))
