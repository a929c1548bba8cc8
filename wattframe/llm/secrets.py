"""Secrets in texts: passwords, access keys and long hexadecimal keys, also below layers of encoding.

Every text is scanned as it is.  Texts that hold something encoded then go through a worklist:
each layer is unwrapped (URL escapes, Unicode and character escapes, base64, compressed data), the
result is scanned again, and its own layers are added until nothing new turns up.  Layers seen
before are skipped, so data that unpacks to itself ends.  What is found in a layer is reported at
the characters of the original text that it came from; a find that a span of the same kind already
covers is not repeated.

Null and empty texts hold no secrets.  Rows are treated one by one, so repeated rows get the same
spans each.  Compressed data is unpacked to its end, but read in overlapping chunks, so that data made
to fill the memory of a task does not.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import codecs
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import map_slices
from wattframe.sources.tables import read_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CHUNK = 4 << 20  # unpacked bytes that are scanned at once, and on to the end of their last word
OVERLAP = CHUNK // 4  # bytes that a chunk repeats of the one before it
LONGEST = 16 * CHUNK  # bytes after which even a word is cut
STEP = 1 << 16
REPLACEMENT = "[secret]"

URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
# Base64 is often wrapped: lines of one length, and a last one that may be shorter.
LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+(?:\r?\n[\x20\t>]*+[A-Za-z0-9+/_-]++)+={0,2}")
SIGN = re.compile(r"[+/_-]")
LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
# A text without any of these has neither a secret nor a layer to unwrap.
WORTH_A_LOOK = (r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}|%[0-9A-Fa-f]{2}|\\[ux]|&#"
                r"|[A-Za-z0-9+/_-]{16}")

SPANS = "array<struct<kind:string,start:int,end:int,layer:int>>"


def scan(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind number, start, end) of every secret written plainly in ``text``."""
    for m in ASSIGN.finditer(text):
        if m.end(1) - m.start(1) >= 6:
            yield 0, m.start(), m.end()
    for m in ACCESS.finditer(text):
        if m.end() - m.start() >= 20:
            yield 1, m.start(), m.end()
    for m in HEX.finditer(text):
        yield 2, m.start(), m.end()


class Layer:
    """A text and, for every character, the span of the original text that it came from."""

    def __init__(self, text: str, starts: np.ndarray, ends: np.ndarray):
        self.text, self.starts, self.ends = text, starts, ends

    def replaced(self, pattern: re.Pattern, decode) -> Layer | None:
        """A new layer with every match of ``pattern`` decoded in place, or None without any change.

        ``decode`` returns (character, length of its source in the match) pairs, or None.
        """
        texts, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            if (found := decode(m)) is None:
                continue
            texts.append(self.text[at:m.start()])
            starts.append(self.starts[at:m.start()])
            ends.append(self.ends[at:m.start()])
            at = m.start()
            for character, length in found:
                texts.append(character)
                starts.append(self.starts[at:at + 1])
                ends.append(self.ends[at + length - 1:at + length])
                at += length
        if not texts:
            return None
        texts.append(self.text[at:])
        return Layer("".join(texts), np.concatenate([*starts, self.starts[at:]]),
                     np.concatenate([*ends, self.ends[at:]]))

    def inner(self, text: str, start: int, end: int) -> Layer:
        """A layer whose every character came from ``start:end`` of this one."""
        return Layer(text, np.broadcast_to(self.starts[start], len(text)), np.broadcast_to(self.ends[end - 1], len(text)))


def _url(m: re.Match) -> list[tuple[str, int]] | None:
    try:
        text = bytes.fromhex(m.group().replace("%", "")).decode()
    except UnicodeDecodeError:
        return None
    return [(c, 3 * len(c.encode())) for c in text]


def _escape(m: re.Match) -> list[tuple[str, int]] | None:
    code = int(m.group(m.lastindex), 10 if m.lastindex == 5 else 16)
    return [(chr(code), len(m.group()))] if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


class Source:
    """Bytes that come in pieces, read like a file."""

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces, self.held = iter(pieces), b""

    def head(self, size: int) -> bytes:
        """The next ``size`` bytes, or fewer at the end, which stay to be read."""
        held = [self.held]
        while size > sum(map(len, held)) and (piece := next(self.pieces, b"")):
            held.append(piece)
        self.held = b"".join(held)
        return self.held[:size]

    def read(self, size: int = STEP) -> bytes:
        held = self.held or next(self.pieces, b"")
        self.held = held[size:]
        return held[:size]


def _inflated(source: Source) -> Iterator[bytes]:
    """Data of all joined gzip or zlib members."""
    data, member = source.read(), zlib.decompressobj(47)
    while data:
        yield member.decompress(data, STEP)
        data = member.unconsumed_tail
        if member.eof:
            data, member = member.unused_data, zlib.decompressobj(47)
        data = data or source.read()
    yield member.flush()


def _frames(source: Source) -> Iterator[bytes]:
    """Data of all joined zstandard frames."""
    few = 1 << 10  # a few bytes may hold megabytes
    data, member = source.read(few), zstandard.ZstdDecompressor().decompressobj()
    while data:
        yield member.decompress(data)
        data = b""
        if member.eof:
            data, member = member.unused_data, zstandard.ZstdDecompressor().decompressobj()
        data = data or source.read(few)


def _unpacked(source: Source, magic: bytes) -> Iterator[bytes]:
    """The data below one compression, as far as it can be read."""
    if magic[:3] == b"BZh":
        file = bz2.BZ2File(source)
        pieces = iter(lambda: file.read1(STEP), b"")
    elif magic == b"\x28\xb5\x2f\xfd":
        pieces = _frames(source)
    else:
        pieces = _inflated(source)
    try:
        yield from filter(None, pieces)
    except (zlib.error, EOFError, OSError, ValueError, zstandard.ZstdError):
        return


def _is_packed(head: bytes) -> bool:
    """Whether data begins like gzip, zlib, bzip2 or zstandard data and can be unpacked."""
    if head[:2] == b"\x1f\x8b" or head[:1] == b"\x78" and len(head) > 2 and int.from_bytes(head[:2]) % 31 == 0 or head[:3] == b"BZh" \
            or head[:4] == b"\x28\xb5\x2f\xfd":
        return bool(next(_unpacked(Source([head]), head[:4]), b""))
    return False


def _chunks(data: bytes) -> Iterator[bytes]:
    """``data`` without any compression, in chunks that overlap and end with a word."""
    source, seen = Source([data]), set()
    while _is_packed(head := source.head(CHUNK)) and (key := xxhash.xxh3_128_digest(head)) not in seen:
        seen.add(key)
        source = Source(_unpacked(source if len(head) == CHUNK else Source([head]), head[:4]))
    chunk = bytearray()
    while piece := source.read():
        chunk += piece
        if len(chunk) < CHUNK:
            continue
        last = max(piece.rfind(b" "), piece.rfind(b"\n"))
        if last >= 0 or len(chunk) >= LONGEST:
            end = len(chunk) - len(piece) + last + 1 if last >= 0 else len(chunk)
            yield bytes(chunk[:end])
            del chunk[:max(chunk.find(b" ", end - OVERLAP, end), end - OVERLAP)]
    if chunk:
        yield bytes(chunk)


def _decoded(run: str) -> bytes:
    """Bytes of a base64 run in either alphabet, without an incomplete end."""
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    return base64.b64decode(body[:len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3))


def _base64(run: str) -> Iterator[str]:
    """The texts in a base64 run, unpacked if compressed; none if it holds no text."""
    try:
        data = _decoded(run)
    except binascii.Error:
        return
    for chunk in _chunks(data):
        try:
            text = chunk.decode()
        except UnicodeDecodeError:
            continue
        if sum(n for c, n in Counter(text).items() if c.isprintable() or c.isspace()) >= 0.9 * len(text):
            yield text


def _parts(run: str) -> Iterator[tuple[str, int, int]]:
    """Texts in base64 that follows a word and a sign of the alphabet, as in the path of a URL: text, start, end."""
    at = 0
    for sign in SIGN.finditer(run):
        start = sign.end()
        if start < at or len(run) - start < 12:
            continue
        head = _decoded(run[start:start + 16])
        packed = head[:2] in (b"\x1f\x8b", b"BZ", b"\x28\xb5") or head[:1] == b"\x78"
        try:
            if not packed and not codecs.utf_8_decode(head[:9], "strict", False)[0].replace("\n", " ").isprintable():
                continue
        except UnicodeDecodeError:
            continue
        data = _decoded(run[start:])
        if packed and _is_packed(data):
            at = len(run)
            yield from ((text, start, at) for text in _base64(run[start:]))
            continue
        try:
            text = data.decode()
        except UnicodeDecodeError as odd:  # another part of the path follows
            text = data[:odd.start].decode()
        at = min(len(run), start + -(-len(text.encode()) * 4 // 3))
        yield text, start, at


def _blocks(text: str) -> Iterator[tuple[str, int, int]]:
    """Wrapped base64 in ``text``, with its lines joined: run, start, end."""
    for m in LINES.finditer(text):
        lines = [(line.start(), line.end()) for line in LINE.finditer(text, m.start(), m.end())]
        sizes, first = [end - start for start, end in lines], 0
        while first < len(lines) - 1:
            last = first + 1  # the first line may have a length of its own, after other text
            while last + 1 < len(lines) and sizes[last + 1] == sizes[first + 1]:
                last += 1
            shorter = last + 1 < len(lines) and sizes[last + 1] < sizes[last]
            # The line after the block, or the one before it, may be a word of the text around it.
            for a in (first, first + 1):
                for b in (last + shorter, last, last - 1):
                    if b > a:
                        yield "".join(text[s:e] for s, e in lines[a:b + 1]), lines[a][0], lines[b][1]
            first = last


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly below this one."""
    for pattern, decode in ((URL, _url), (ESCAPE, _escape)):
        if (found := layer.replaced(pattern, decode)) is not None:
            yield found
    for run, start, end in _blocks(layer.text):
        for text in _base64(run):
            yield layer.inner(text, start, end)
    for m in BASE64.finditer(layer.text):
        whole = False
        for text in _base64(m.group()):
            whole = True
            yield layer.inner(text, m.start(), m.end())
        if not whole:
            for text, start, end in _parts(m.group()):
                yield layer.inner(text, m.start() + start, m.start() + end)


class Cover:
    """Spans of which none lies in another, sorted."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def holds(self, start: int, end: int) -> bool:
        k = bisect_right(self.starts, start) - 1
        return k >= 0 and self.ends[k] >= end

    def add(self, start: int, end: int) -> None:
        if not self.holds(start, end):
            first, last = bisect_left(self.starts, start), bisect_right(self.ends, end)
            self.starts[first:last], self.ends[first:last] = [start], [end]


def secrets_of(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind number, end, layer number) of every secret, in this order; layer 0 is the text itself."""
    found, covers = [], [Cover() for _ in KINDS]
    for kind, start, end in scan(text):
        found.append((start, kind, end, 0))
        covers[kind].add(start, end)
    at = np.arange(len(text) + 1, dtype=np.int64)
    # Layers are unwrapped one at a time, so only those above the current one are held.
    open_, seen = [unwrapped(Layer(text, at[:-1], at[1:]))], {_digest(text)}
    while open_:
        if (below := next(open_[-1], None)) is None:
            open_.pop()
            continue
        if (key := _digest(below.text)) in seen:
            continue
        seen.add(key)
        for kind, start, end in scan(below.text):
            a, b = int(below.starts[start]), int(below.ends[end - 1])
            if not covers[kind].holds(a, b):
                covers[kind].add(a, b)
                found.append((a, kind, b, len(open_)))
        open_.append(unwrapped(below))
    return sorted(found)


def _digest(text: str) -> bytes:
    return xxhash.xxh3_128_digest(text.encode("utf-8", "surrogatepass"))


def _found(part: pa.RecordBatch) -> dict[int, list[tuple[int, int, int, int]]]:
    """Secrets by row number, for the rows that have any."""
    column = part.column("text")
    rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, WORTH_A_LOOK), False)
                          .to_numpy(zero_copy_only=False))
    return {int(r): f for r in rows if (f := secrets_of(column[int(r)].as_py()))}


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: doc_id and ``spans``, sorted by start and kind; ``end`` is exclusive."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layer", pa.int32())]))

    def run(part: pa.RecordBatch) -> dict:
        found = _found(part)
        spans = [[{"kind": KINDS[k], "start": s, "end": e, "layer": n} for s, k, e, n in found.get(r, ())]
                 for r in range(part.num_rows)]
        return {"doc_id": part.column("doc_id"), "spans": pa.array(spans, kind)}

    return map_slices(documents.select("doc_id", "text"), "text", f"doc_id long, spans {SPANS}", run)


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret replaced by a marker, and ``n_chars`` counted anew if it exists."""
    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        found = _found(part)
        if not found:
            return part
        texts = part.column("text").to_pylist()
        for r, spans in found.items():
            out, at = [], 0
            for start, _, end, _ in spans:
                if start >= at:
                    out += texts[r][at:start], REPLACEMENT
                at = max(at, end)
            texts[r] = "".join([*out, texts[r][at:]])
        k = part.schema.get_field_index("text")
        part = part.set_column(k, part.schema.field(k), pa.array(texts, part.schema.field(k).type))
        if (k := part.schema.get_field_index("n_chars")) >= 0:
            part = part.set_column(k, part.schema.field(k), pc.utf8_length(part.column("text")).cast(part.schema.field(k).type))
        return part

    return documents.mapInArrow(lambda batches: (run(b) for b in batches), documents.schema)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and digest of the plainly written ones, and all spans as text."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["layer"] == 0)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined("spans").alias("spans"))
