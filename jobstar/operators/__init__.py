"""DataFrame -> DataFrame building blocks: ordered dedup, ids, upsert, selection, checks."""
