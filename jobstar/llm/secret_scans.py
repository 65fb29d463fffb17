"""Find credentials in texts, also behind nested URL, Unicode, base64 and compressed encodings.

Every text starts a worklist. A layer is scanned, then everything in it that decodes opens a
further layer, until nothing new decodes. Matches in a decoded layer are mapped back to the
characters of the original text that hold them. A layer with the text and place of one that was
opened before is not opened again, nor is one equal to a layer around it, which is a cycle.

Base64 is read on over line ends. What does not decode from its first character, such as one
that follows a URL path, is tried again after each separator. Compressed data within compressed
data is opened until no known header is left, up to ``MOST_EXPANDED`` bytes a layer, so that a few
kilobytes of hostile text can't fill an executor.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from functools import partial
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["assign", "access", "hex"]
ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE = 12

ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
BASE64_BREAKS = re.compile(r"[/_-]|\r?\n[\x20\t]*")
STANDARD = str.maketrans("-_", "+/")
#: Base64 characters that must be there and bytes that must be readable, of which a cut character can lack three.
LEAST_CODED, LEAST_READABLE = 16, 9
INFLATE = partial(zlib.decompressobj, zlib.MAX_WBITS | 32)
MAGIC = {b"\x1f\x8b": INFLATE, b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor,
         b"x\x01": INFLATE, b"x\x9c": INFLATE, b"x\xda": INFLATE, b"x^": INFLATE}
#: Bytes read of one compressed layer. Text that people write never expands this far.
MOST_EXPANDED = 8 << 20
REDACTED = "[secret]"
SCAN_TYPE = "n_assign long, n_access long, n_hex long, base array<string>, spans array<string>, redacted string"

Span = tuple[int, int, int]  # start, kind, end


def find_secrets(text: str) -> list[Span]:
    """Spans of the three kinds in one plain layer."""
    found: list[Span] = []
    folded = text.lower()
    if any(hint in folded for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def _unescape(piece: str) -> str | None:
    if piece[0] == "&":
        return html.unescape(piece)
    try:
        if piece[0] == "%":
            return unquote_to_bytes(piece).decode()
        if piece[1] == "x":
            return bytes.fromhex(piece.replace("\\x", "")).decode()
        return bytes.fromhex(piece.replace("\\u", "")).decode("utf-16-be")
    except UnicodeDecodeError:
        return None


def _decoded(body: str) -> bytes:
    """Bytes of base64 without padding; a last character that fills no byte is left out."""
    body = body[:-1] if len(body) % 4 == 1 else body
    return base64.b64decode(body + "=" * (-len(body) % 4))


def _readable(raw: bytes) -> str:
    """The text that ``raw`` starts with, up to the first byte that is none."""
    try:
        text = raw.decode()
    except UnicodeDecodeError as error:
        text = raw[:error.start].decode()
    return text[:next((i for i, c in enumerate(text) if not (c.isprintable() or c in "\t\r\n")), len(text))]


def _expanded(raw: bytes) -> tuple[bytes, int]:
    """Content of the compressed streams that ``raw`` starts with, and how many bytes they take."""
    parts, rest = [], raw
    while opener := next((opener for magic, opener in MAGIC.items() if rest.startswith(magic)), None):
        stream = opener()
        try:
            part = stream.decompress(rest, MOST_EXPANDED)
        except (OSError, EOFError, ValueError, zlib.error, lzma.LZMAError):
            break
        if len(part) == MOST_EXPANDED:
            return part, len(raw)
        if not stream.eof:
            break
        parts.append(part)
        rest = stream.unused_data
    return b"".join(parts), len(raw) - len(rest)


def _opened(raw: bytes) -> tuple[str, int]:
    """Text behind all compressed layers of ``raw``, and how many bytes of it the outermost takes; 0 if it is not compressed."""
    inner, taken = _expanded(raw)
    seen, used = {raw}, taken
    while used and inner not in seen:
        seen.add(inner)
        further, used = _expanded(inner)
        inner = further if used else inner
    text = _readable(inner)
    return (text if len(text.encode()) == len(inner) else ""), taken


class Layer:
    """A decoded text and, for each character, the range of the original text it came from."""

    def __init__(self, text: str, starts, ends, around: tuple[str, ...] = ()):
        self.text, self.starts, self.ends, self.around = text, starts, ends, around

    def inner(self) -> list[Layer]:
        """Layers that open directly from this one."""
        chain = (*self.around, self.text)
        found = [*self._escaped(chain), *self._base64(chain)]
        return [layer for layer in found if layer.text not in chain]

    def _escaped(self, chain):
        if not ("%" in self.text or "\\" in self.text or "&#" in self.text):
            return
        parts, starts, ends, at = [], [], [], 0
        for match in ESCAPES.finditer(self.text):
            plain = _unescape(match[0])
            if plain is None:
                continue
            low, high = match.span()
            parts += [self.text[at:low], plain]
            starts += [*self.starts[at:low], *[self.starts[low]] * len(plain)]
            ends += [*self.ends[at:low], *[self.ends[high - 1]] * len(plain)]
            at = high
        if parts:
            yield Layer("".join(parts) + self.text[at:], [*starts, *self.starts[at:]], [*ends, *self.ends[at:]], chain)

    def _base64(self, chain):
        for match in BASE64.finditer(self.text):
            low, high = match.span()
            stop = low + len(match[0].rstrip("="))
            places = [i for i in range(low, stop) if self.text[i] not in "\r\n\t\x20"] if "\n" in match[0] else range(low, stop)
            body = "".join(self.text[i] for i in places).translate(STANDARD) if "\n" in match[0] else self.text[low:stop].translate(STANDARD)
            begins = [0, *(bisect_left(places, m.end()) for m in BASE64_BREAKS.finditer(self.text, low, stop))]
            done = 0
            for at in begins:
                if at < done or len(body) - at < LEAST_CODED:
                    continue
                head = _decoded(body[at:at + LEAST_CODED])
                packed = head.startswith(tuple(MAGIC))
                if not packed and len(_readable(head).encode()) < LEAST_READABLE:
                    continue
                raw = _decoded(body[at:])
                text, taken = _opened(raw) if packed else ("", 0)
                if taken:
                    done = min(len(body), at + -(-taken * 4 // 3))
                    end = high if done == len(body) else places[done - 1] + 1
                    if text:
                        yield Layer(text, [self.starts[places[at]]] * len(text), [self.ends[end - 1]] * len(text), chain)
                    continue
                text = _readable(raw)
                if len(text.encode()) < LEAST_READABLE:
                    continue
                starts, ends, byte = [], [], 0
                for char in text:
                    starts.append(self.starts[places[at + byte * 4 // 3]])
                    byte += len(char.encode())
                    done = min(len(body), at + -(-byte * 4 // 3))
                    ends.append(self.ends[places[done - 1]])
                yield Layer(text, starts, ends, chain)
                if done < len(body) - 1:  # its last characters can already belong to what follows
                    done = max(at + 1, begins[bisect_right(begins, done) - 1])


def scan(text: str) -> tuple[list[Span], list[Span]]:
    """Spans in the text as it stands, and the spans of all layers, both sorted and without repeats."""
    base = find_secrets(text)
    every = set(base)
    work, opened = Layer(text, range(len(text)), range(1, len(text) + 1)).inner(), set()
    while work:
        layer = work.pop()
        if (mark := (layer.text, layer.starts[0], layer.ends[-1])) in opened:
            continue
        opened.add(mark)
        every |= {(layer.starts[a], kind, layer.ends[b - 1]) for a, kind, b in find_secrets(layer.text)}
        work += layer.inner()
    return base, sorted(every)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span, merged where they overlap, replaced by a placeholder."""
    parts, at = [], 0
    for start, _, end in spans:
        if start >= at:
            parts += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _named(spans: list[Span]) -> list[str]:
    return [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]


def scan_column(text: Column) -> Column:
    """Struct per text: matches per kind and ``base`` spans of the plain text, ``spans`` of all
    layers, and the ``redacted`` text, null where there is nothing to redact.

    Spans read ``kind:start:end`` in code points, end exclusive. A null or empty text has no spans. Very
    long texts are scanned whole.
    """

    def run(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            plain = value.as_py() or ""
            base, every = scan(plain)
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            rows.append((*counts, _named(base), _named(every), redact(plain, every) if every else None))
        columns = list(zip(*rows)) if rows else [[]] * 6
        kinds = [pa.int64()] * 3 + [pa.list_(pa.string())] * 2 + [pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["n_assign", "n_access", "n_hex", "base", "spans", "redacted"])

    return F.arrow_udf(run, SCAN_TYPE)(text)


def scan_documents(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: its key and what :func:`scan_column` finds. Repeated rows are scanned alike."""
    return docs.select(F.col(key).alias("doc_id"), scan_column(F.col(text)).alias("_scan")).select("doc_id", "_scan.*")
