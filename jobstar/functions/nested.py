"""Column expressions over the nested posting fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUIREMENT_TILE = "requirement"


def first_city(location: str = "location") -> Column:
    """City of the first place; null when there is none. Later places are not tried.

    ``get`` returns null for an empty list, where ``[0]`` would fail under ANSI mode.
    """
    return F.get(F.col(f"{location}.places"), 0)["city"]


def first_seniority(seniority: str = "seniority") -> Column:
    """First seniority level; null for a missing or empty list."""
    return F.get(F.col(seniority), 0)


def requirement_tiles(tiles: str = "tiles") -> Column:
    """The requirement tiles of a posting as ``array<struct<tile_pos, name>>``.

    Keeps tiles whose type is exactly ``requirement``; ``tile_pos`` is the index in the
    full tile list. Evaluated per row before any shuffle, so only the names travel.
    """
    found = F.transform(F.col(f"{tiles}.values"), lambda t, i: F.when(
        t["type"] == F.lit(REQUIREMENT_TILE), F.struct(i.cast("long").alias("tile_pos"), t["value"].alias("name"))))
    return F.filter(found, lambda t: t.isNotNull())


def rounded(c: Column, places: int = 6) -> Column:
    return F.round(c, places)
