"""Column expressions: snapshot paths, surrogate keys, nested fields and text forms."""

from jobstar.functions.keys import coerce_id, number_text, surrogate_key, surrogate_key_of
from jobstar.functions.nested import first_city, first_seniority, requirement_tiles
from jobstar.functions.paths import batch_time_text, parent_folder, path_time, snapshot_prefix

__all__ = [
    "batch_time_text", "coerce_id", "first_city", "first_seniority", "number_text",
    "parent_folder", "path_time", "requirement_tiles", "snapshot_prefix", "surrogate_key",
    "surrogate_key_of",
]
