"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

A model file is compiled into a transducer: the normaliser turns spaces into marks and puts one
before the text, every piece is an arc from its characters to its number, and characters without a
piece fall back to the pieces of their UTF-8 bytes.  Composed with a text, it becomes a lattice;
the path of least total weight (tropical semiring) is the encoding.

In unigram models an arc weighs minus the score of its piece.  In merge-based models (BPE) arcs
weigh nothing, but two pieces may follow each other only if merging their joined text gives back
just these two; exactly one path is then left, the one that merging the whole text would give.

No piece crosses the start of a word or the sign after it, so each word is a lattice of its own and
repeated words are looked up.  Null texts have null pieces; empty texts have none.  Decoding gives back the text,
except that the mark character itself (U+2581) comes back as a space.
"""

from __future__ import annotations

import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import map_slices
from wattframe.sources.tables import read_table

MARK = "\u2581"
MODEL_FILE = "piece_bpe_32k.model"
LETTER, SIGN = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]", r"[!-/:-@\[-^`{-~]"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER, BYTE = 1, 2, 3, 4, 6
MOST_WORDS = 400_000  # words looked up per process before the table starts anew


def _fields(data: bytes) -> list[tuple[int, int | bytes]]:
    """(field number, value) of a protocol buffer message; values are not interpreted further."""
    out, at = [], 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            out.append((key >> 3, number()))
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            out.append((key >> 3, data[at:at + size]))
            at += size
    return out


class Transducer(dict):
    """A compiled model; as a dictionary, it maps normalised words to their packed piece numbers."""

    def __init__(self, model: bytes):
        super().__init__()
        fields = _fields(model)
        trainer = dict(_fields(next((v for k, v in fields if k == 2), b"")))
        rules = dict(_fields(next((v for k, v in fields if k == 3), b"")))
        self.kind = trainer.get(3, UNIGRAM)
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models can be compiled")
        if rules.get(2) or rules.get(4, 1):
            raise ValueError("models that rewrite characters or drop white space are not supported")
        self.prefix = MARK if rules.get(3, 1) else ""
        self.ids, self.scores, self.bytes, self.output, self.unknown = {}, [], {}, [], 0
        for number, (_, piece) in enumerate((k, dict(_fields(v))) for k, v in fields if k == 1):
            text, kind = piece[1].decode(), piece.get(3, NORMAL)
            self.scores.append(struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0)
            self.output.append(b"" if kind == CONTROL else text.replace(MARK, " ").encode())
            if kind in (NORMAL, USER):
                self.ids[text] = number
            elif kind == UNKNOWN:
                self.unknown, self.output[-1] = number, " \u2047 ".encode()
            elif kind == BYTE:
                self.bytes[int(text[3:5], 16)] = number
                self.output[-1] = bytes([int(text[3:5], 16)])
        self.beginnings = {p[:n]: False for p in self.ids for n in range(1, len(p))} | dict.fromkeys(self.ids, True)
        self.longest = max(map(len, self.ids), default=1)
        self.floor = min(self.scores, default=0.0) - 10
        self.pairs: dict[tuple[str, str], bool] = {}
        inner = [p for p in self.ids if MARK in p.lstrip(MARK)]
        if inner:
            raise ValueError("models with pieces of several words are not supported")
        alone = "".join(c for c in "\n\r\t" if not any(c in p for p in self.ids))
        words = f"{MARK}*[^{MARK}{alone}]+|{MARK}+" + (f"|[{alone}]" if alone else "")
        if not any(re.search(LETTER + SIGN, p) for p in self.ids):  # then a text can also be cut there
            words = f"{MARK}*{LETTER}+(?={SIGN})|{words}"
        self.words = re.compile(words)

    def merged(self, text: str) -> list[str]:
        """``text`` after merging neighbours by score, the best and leftmost pair first."""
        parts = list(text)
        while len(parts) > 1:
            ranked = [(-self.scores[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in self.ids]
            if not ranked:
                break
            k = min(ranked)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def follows(self, before: str, piece: str) -> bool:
        """Whether a merge-based model can have ``piece`` right after ``before`` (empty: at the start)."""
        known = self.pairs.get((before, piece))
        if known is None:
            if len(self.pairs) >= MOST_WORDS:
                self.pairs.clear()
            known = self.merged(before + piece) == [p for p in (before, piece) if p]
            self.pairs[before, piece] = known
        return known

    def path(self, word: str) -> list[str]:
        """Pieces on the shortest path through the lattice of a normalised word."""
        last = self._only_path(word) if self.kind == BPE else self._best_path(word)
        out, end = [], len(word)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _only_path(self, word: str) -> list[str]:
        """Last piece of the single path to every position, all arcs weighing nothing."""
        size = len(word)
        last: list[str | None] = [""] + [None] * size
        known, whole = self.pairs.get, self.beginnings.get
        for start in range(size):
            before = last[start]
            for end in range(start + 1, size + 1):
                piece = word[start:end]
                is_piece = whole(piece)
                if is_piece is None and end > start + 1:
                    break
                if last[end] is None and (is_piece or end == start + 1):
                    fits = known((before, piece))
                    if self.follows(before, piece) if fits is None else fits:
                        last[end] = piece
        return last

    def _best_path(self, word: str) -> list[str]:
        """Last piece of the lightest path to every position; ties go to the longer piece."""
        last, weight = [""], [0.0]
        for end in range(1, len(word) + 1):
            best = (float("inf"), "")
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in self.ids or start == end - 1:
                    score = self.scores[self.ids[piece]] if piece in self.ids else self.floor
                    if weight[start] - score < best[0]:
                        best = weight[start] - score, piece
            weight.append(best[0])
            last.append(best[1])
        return last

    def __missing__(self, word: str) -> bytes:
        numbers = []
        for piece in self.path(word):
            if piece in self.ids:
                numbers.append(self.ids[piece])
            elif self.bytes:
                numbers += [self.bytes[b] for b in piece.encode()]
            else:
                numbers.append(self.unknown)
        packed = np.array(numbers, np.int32).tobytes()
        if len(word) <= 64:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Packed 32-bit piece numbers of a text."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, self.words.findall(self.prefix + text.replace(" ", MARK))))

    def decode(self, numbers: np.ndarray) -> str:
        text = b"".join(map(self.output.__getitem__, numbers.tolist())).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def load(path: str | None = None) -> Transducer:
    """Compile a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return Transducer(file.read())


def encode(documents: DataFrame, model: Transducer) -> DataFrame:
    """``documents`` with ``pieces``, the piece numbers of every whole text (replaced if it exists)."""
    rows = documents.drop("pieces")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema] + ["pieces array<int>"])

    def run(part: pa.RecordBatch) -> dict:
        encoder, texts = shared.value, part.column("text").to_pylist()
        packed = [encoder.encode(t or "") for t in texts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        pieces = pa.ListArray.from_arrays(
            pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)),
            mask=pa.array([t is None for t in texts], pa.bool_()))
        return dict(zip(part.schema.names, part.columns)) | {"pieces": pieces}

    return map_slices(rows, "text", schema, run)


def decode(encoded: DataFrame, model: Transducer) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``pieces`` stand for."""
    rows = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema] + ["decoded string"])

    def run(batches):
        for part in batches:
            lists = part.column("pieces")
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = [shared.value.decode(values[a:b]) if ok else None
                     for a, b, ok in zip(ends, ends[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_pydict(dict(zip(part.schema.names, part.columns)) | {"decoded": pa.array(texts, pa.string())})

    return rows.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece numbers of every whole document, and the text decoded from them."""
    model = load()
    encoded = encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text")
    return decode(encoded, model).select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "decoded")
