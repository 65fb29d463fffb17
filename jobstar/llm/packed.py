"""Rows that carry arrays of hashed keys, so that a shuffle moves bytes and not one row per key."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

#: ``bucket`` says where rows meet and ``chunk`` whom they came from or go to.
PACKED = "bucket int, chunk int, keys binary, counts binary, extra binary"
SCHEMA = pa.schema([("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("extra", pa.binary())])


def squeeze(values: np.ndarray) -> bytes:
    """Bytes of an array, for the shuffle to compress: differences in order, equal byte positions together."""
    kind = np.dtype(f"u{values.itemsize}")
    steps = np.diff(values.view(kind), prepend=kind.type(0)) if values.dtype.kind in "iu" else values
    return steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unsqueeze(data: bytes, kind) -> np.ndarray:
    kind = np.dtype(kind)
    steps = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()
    return np.cumsum(steps, dtype=kind) if kind.kind in "iu" else steps


def compressed(values: np.ndarray) -> bytes:
    """Bytes of an array with equal byte positions together; small numbers take little room."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def restored(data: bytes, kind) -> np.ndarray:
    """The array behind ``compressed`` bytes."""
    kind = np.dtype(kind)
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(kind.itemsize, -1).T).view(kind).ravel()


def packed_rows(bucket: np.ndarray, buckets: int, chunk: int, *columns: np.ndarray) -> pa.Table:
    """One row per bucket that has keys; ``columns`` are the keys and up to two values for each."""
    order = np.argsort(bucket, kind="stable")
    stops = np.searchsorted(bucket[order], np.arange(buckets + 1))
    held = [c[order] for c in columns]
    return pa.Table.from_pylist([{"bucket": int(b), "chunk": chunk} | {name: squeeze(c[stops[b]:stops[b + 1]]) for name, c in zip(("keys", "counts", "extra"), held)}
                                 for b in np.flatnonzero(np.diff(stops))], SCHEMA)


def unpacked(table: pa.Table, name: str, kind) -> np.ndarray:
    """One column of all rows as one array."""
    return np.concatenate([np.empty(0, kind), *(unsqueeze(x, kind) for x in table[name].to_pylist() if x)])


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order and the sums of their values."""
    return _reduced(np.add, keys, *values)


def smallest(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order and the smallest of their values."""
    return _reduced(np.minimum, keys, *values)


def _reduced(reduce: np.ufunc, keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    return keys[first], *(reduce.reduceat(v[order], first) if len(first) else v[:0] for v in values)
