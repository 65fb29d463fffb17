"""Snapshot paths: the time encoded in a raw object's path, and the path built from a time.

Snapshots land at ``raw/job_postings/yyyy/MM/dd/HH_mm_ss.json`` (one JSON document) or as
a folder ``raw/job_postings/yyyy/MM/dd/HH_mm_ss/`` of JSON Lines part files closed by a
``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "raw/job_postings/"
_TIME = r"(\d{4})/(\d{2})/(\d{2})/(\d{2})_(\d{2})_(\d{2})"
# A time followed by ".json" or "/" (object paths).
OBJECT_TIME = r"^raw/job_postings/" + _TIME + r"(\.json$|/)"
# A time followed by ".json", "/" or the end (snapshot paths, folders without slash).
SNAPSHOT_TIME = r"^raw/job_postings/" + _TIME + r"(\.json$|/|$)"

ENVELOPE_PATH = r"^raw/job_postings/\d{4}/\d{2}/\d{2}/\d{2}_\d{2}_\d{2}\.json$"
PART_PATH = r"^raw/job_postings/\d{4}/\d{2}/\d{2}/\d{2}_\d{2}_\d{2}/[^/]+\.json$"
MARKER_PATH = r"^raw/job_postings/\d{4}/\d{2}/\d{2}/\d{2}_\d{2}_\d{2}/_SUCCESS$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def path_time(path: Column | str, pattern: str = SNAPSHOT_TIME) -> Column:
    """Snapshot time in a path as ``timestamp_ntz``; null without a real calendar time."""
    p = _as_col(path)
    parts = [F.nullif(F.regexp_extract(p, pattern, i), F.lit("")).try_cast("int") for i in range(1, 7)]
    return F.try_make_timestamp_ntz(*parts)


def snapshot_prefix(ts: Column | str) -> Column:
    """``raw/job_postings/yyyy/MM/dd/HH_mm_ss`` for a snapshot time."""
    return F.concat(F.lit(RAW_PREFIX), F.date_format(_as_col(ts), "yyyy/MM/dd/HH_mm_ss"))


def parent_folder(path: Column | str) -> Column:
    """The folder of an object path, without trailing slash."""
    return F.regexp_replace(_as_col(path), r"/[^/]*$", "")


def batch_time_text(ts: Column | str) -> Column:
    """The batch time as text at whole seconds, ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_as_col(ts), "yyyy-MM-dd HH:mm:ss")
