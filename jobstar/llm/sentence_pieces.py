"""Encode texts with a SentencePiece model, and decode them, in batches of NumPy arrays.

Texts are cut where no piece can reach across, and each distinct part is encoded once. Parts of
equal length advance together. Hashes of all their substrings probe the sorted keys of the
pieces. For a model of piece probabilities, the best segmentation up to each character is the
maximum over the last piece, whose length is the way back. For a model of merges, the best
pair of neighbours is merged in each round.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.llm.arrays import RangeHash, slices, utf8
from jobstar.llm.id_cache import CACHED_SLICE, IdCache, gathered

SPACE = "▁"
#: How far a character without a piece lies below the least probable piece.
UNKNOWN_PENALTY = 10.0


class Pieces:
    """Pieces of a model with their scores, as sorted hashes; ``raw[b]`` is the id of byte ``b``."""

    def __init__(self, pieces: list[str], scores: list[float], raw: list[int], skipped: set[int], merges: bool):
        usable = [i for i in range(len(pieces)) if i not in skipped]
        points = np.frombuffer("".join(pieces[i] for i in usable).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(pieces[i]) for i in usable])
        ends = np.cumsum(sizes)
        keys = RangeHash(points).of(ends - sizes, ends)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(usable)[order]
        self.scores = np.array(scores)[self.ids]
        self.longest, self.raw, self.merges = int(sizes.max()), raw, merges
        text = [pieces[i].replace(SPACE, " ").encode() if i not in skipped else b"" for i in range(len(pieces))]
        for byte, i in enumerate(raw):
            text[i] = bytes([byte])
        self.sizes = np.array([len(x) for x in text])
        self.text = np.frombuffer(b"".join(text), np.uint8)
        self.starts = np.cumsum(self.sizes) - self.sizes

    @classmethod
    def load(cls, content: bytes) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        every = range(model.vocab_size())
        pieces, scores = [model.id_to_piece(i) for i in every], [model.get_score(i) for i in every]
        raw = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        skipped = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)}
        # Models of merges number their pieces in order; probabilities are no whole numbers.
        return cls(pieces, scores, raw, skipped, merges=all(scores[i].is_integer() for i in every if i not in skipped))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each hash among the keys, or -1."""
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text as it stands."""
        by_length = defaultdict(list)
        for i, text in enumerate(texts):
            by_length[len(text)].append(i)
        out: list[list[int]] = [[]] * len(texts)
        for length, members in by_length.items():
            if not length:
                continue
            points = np.frombuffer("".join(texts[i] for i in members).encode("utf-32-le"), np.uint32)
            segment = self._merge if self.merges else self._best_path
            for i, stops in zip(members, segment(RangeHash(points), len(members), length)):
                out[i] = self._ids(texts[i], stops)
        return out

    def _ids(self, text: str, stops: list[tuple[int, int]]) -> list[int]:
        ids = []
        start = 0
        for stop, at in stops:
            ids += [int(self.ids[at])] if at >= 0 else [self.raw[b] for b in text[start:stop].encode()]
            start = stop
        return ids

    def _best_path(self, hashes: RangeHash, count: int, length: int):
        base = np.arange(count) * length
        best = np.full((count, length + 1), -np.inf)
        back, piece = np.zeros((count, length + 1), np.int64), np.full((count, length + 1), -1)
        best[:, 0] = 0
        unknown = self.scores.min() - UNKNOWN_PENALTY
        for stop in range(1, length + 1):
            for size in range(1, min(stop, self.longest) + 1):
                at = self.find(hashes.of(base + stop - size, base + stop))
                score = best[:, stop - size] + np.where(at >= 0, self.scores[at], unknown if size == 1 else -np.inf)
                better = score > best[:, stop]
                best[better, stop], back[better, stop], piece[better, stop] = score[better], size, at[better]
        for i in range(count):
            stops, stop = [], length
            while stop:
                stops.append((stop, int(piece[i, stop])))
                stop -= int(back[i, stop])
            yield stops[::-1]

    def _merge(self, hashes: RangeHash, count: int, length: int):
        out: list = [None] * count
        live = np.arange(count)
        start = np.tile(np.arange(length + 1), (count, 1)) + (live * length)[:, None]
        worst = -np.inf

        def pair_scores(low, high):
            at = self.find(hashes.of(low, high))
            return np.where(at >= 0, self.scores[at], worst)

        scores = pair_scores(start[:, :-2], start[:, 2:])
        while len(live):
            done = scores.max(axis=1) == worst if scores.shape[1] else np.ones(len(live), bool)
            if done.any():
                ended = start[done]
                found = self.find(hashes.of(ended[:, :-1], ended[:, 1:]))
                for i, stops, at in zip(live[done], (ended[:, 1:] - ended[:, :1]).tolist(), found.tolist()):
                    out[i] = list(zip(stops, at))
                live, start, scores = live[~done], start[~done], scores[~done]
                if not len(live):
                    break
            rows, best = np.arange(len(live)), scores.argmax(axis=1)
            stays = np.ones(start.shape, bool)
            stays[rows, best + 1] = False
            start = start[stays].reshape(len(live), -1)
            stays = np.ones(scores.shape, bool)
            stays[rows, best] = False
            scores = scores[stays].reshape(len(live), -1)
            for side, some in ((best - 1, best > 0), (best, best < scores.shape[1])):
                r, c = rows[some], side[some]
                scores[r, c] = pair_scores(start[r, c], start[r, c + 2])
        return out


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of text parts: at every run of spaces, and before and after every line feed."""
    space, line = data == 32, data == 10
    begins = space | line
    begins[1:] = (space[1:] & ~space[:-1]) | line[1:] | line[:-1]
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(begins)


_CACHES: dict[int, tuple[Pieces, IdCache]] = {}


def _cached(content: bytes) -> tuple[Pieces, IdCache]:
    if hash(content) not in _CACHES:
        pieces = Pieces.load(content)
        _CACHES[hash(content)] = pieces, IdCache(pieces.encode)
    return _CACHES[hash(content)]


def encode_texts(texts: pa.Array, content: bytes):
    """For slices of rows: all ids and the number of ids of each row."""
    _, cache = _cached(content)
    data, offsets = utf8(texts)
    for low, high in slices(offsets, CACHED_SLICE):
        part, ends = data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        if not len(part):
            yield np.empty(0, np.uint32), np.zeros(high - low, np.int64)
            continue
        start = cuts(part, ends)
        stop, raw = np.append(start[1:], len(part)), part.tobytes()
        leads = np.zeros(len(start), bool)
        leads[np.searchsorted(start, ends[:-1][np.diff(ends) > 0])] = True
        keys = RangeHash(part).of(start, stop) ^ leads.astype(np.uint64)
        at, size = cache.places(keys, lambda i: (" " * bool(leads[i]) + raw[start[i]:stop[i]].decode()).replace(" ", SPACE))
        row = np.searchsorted(ends, start, side="right") - 1
        yield cache.ids(at, size), np.bincount(row, size, minlength=high - low).astype(np.int64)


def decode_ids(ids: np.ndarray, counts: np.ndarray, content: bytes) -> list[bytes]:
    """UTF-8 text of each row of ids, without the space that encoding puts in front."""
    pieces, _ = _cached(content)
    text = gathered(pieces.text, pieces.starts[ids], pieces.sizes[ids]).tobytes()
    stops = np.concatenate([[0], np.cumsum(pieces.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    return [text[a + 1:b] if b > a else b"" for a, b in zip(stops[:-1], stops[1:])]


def encode_documents(docs: DataFrame, model_path: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``exact``, whether decoding the ids gives the text again, per row of ``docs``.

    A null text is encoded like an empty one, without ids. For models that keep white space and
    characters as they are, with byte pieces for characters without a piece of their own.
    """
    with open(model_path, "rb") as file:
        content = file.read()

    def run(texts: pa.Array) -> pa.Array:
        ids, counts, exact = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], []
        data, offsets = utf8(texts)
        for some, many in encode_texts(texts, content):
            at = sum(map(len, counts))
            exact += [got == data[offsets[at + i]:offsets[at + i + 1]].tobytes() for i, got in enumerate(decode_ids(some, many, content))]
            ids.append(some)
            counts.append(many)
        many = np.concatenate(counts)
        stops = pa.array(np.concatenate([[0], np.cumsum(many)]), pa.int32())
        return pa.StructArray.from_arrays([pa.array(many), pa.ListArray.from_arrays(stops, pa.array(np.concatenate(ids).astype(np.int32))), pa.array(exact, pa.bool_())],
                                          names=["n_tokens", "ids", "exact"])

    encoded = F.arrow_udf(run, "n_tokens long, ids array<int>, exact boolean")(F.col(text))
    return docs.select(F.col(key).alias("doc_id"), encoded.alias("_encoded")).select("doc_id", "_encoded.*")
