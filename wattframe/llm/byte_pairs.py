"""Byte-pair encoding by speculation: greedy pieces, checked in bulk, merged exactly where they fail.

A tokenizer file is read into tables of tokens and merges.  Every slice of texts is cut into words at
once, by the classes of its characters, and each distinct word is encoded once:

* the longest token that a word starts with is proposed, again and again up to its end;
* a proposal is right exactly if each pair of neighbours would stay apart when merged alone, which is
  tested for all pairs of all words in a few array operations (see :meth:`BytePairs.apart`);
* words with a pair that fails are merged step by step, the earliest merge first.

Special tokens are found in texts before these are cut into words, as the tokenizer's own library
does.  Null texts have null tokens; empty texts have none.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import hash_spans, map_slices, text_bytes
from wattframe.sources.tables import read_table

MODEL_FILE = "byte_bpe_50k.json"
MOST_WORDS = 400_000  # words kept per process; beyond, only those of the last slice stay
LONGEST_KEPT = 64  # bytes of a word that is kept
TOGETHER = 50_000  # words merged at once; their bytes must stay below 2**22
ENCODED_BYTES = 1 << 20  # of text encoded at once; the arrays for it take many times as much memory
DECODED_TOKENS = 1 << 18  # tokens decoded at once, or those of one longer text
NEVER = np.int64(1 << 40)
SIGN, LETTER, NUMBER, SPACE = range(4)  # classes of characters
# Characters that count as white space besides those of the separator categories.
MORE_SPACES = (9, 10, 11, 12, 13, 0x85)


@lru_cache(1)
def _classes() -> np.ndarray:
    """Class of every character, by code point."""
    first = np.array([{"L": LETTER, "N": NUMBER, "Z": SPACE}.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)], np.uint8)
    first[list(MORE_SPACES)] = SPACE
    return first


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in tokenizer files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class BytePairs(dict):
    """A tokenizer's tables; as a dictionary, it maps words to their packed token numbers."""

    def __init__(self, text: str):
        super().__init__()
        file = json.loads(text)
        model, split = file["model"], file["pre_tokenizer"] or {}
        if model["type"] != "BPE" or file["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only byte-level models that take texts as they are can be read")
        letters = _byte_letters()
        ids = {bytes(letters[c] for c in token): number for token, number in model["vocab"].items()}
        self.special = {t["content"].encode(): t["id"] for t in file["added_tokens"]}
        self.output = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, number in [*ids.items(), *self.special.items()]:
            self.output[number] = token
        self.bytes = np.array([ids[bytes([b])] for b in range(256)])

        # Each token's merge: when it happens, and what it joins.  Single bytes are there before all merges.
        self.rank = np.full(len(self.output), -1, np.int64)
        self.left = np.arange(len(self.output))
        self.right = self.left.copy()
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (bytes(letters[c] for c in part) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            joined = ids[a + b]
            self.rank[joined], self.left[joined], self.right[joined] = rank, ids[a], ids[b]
            self.merges[ids[a], ids[b]] = rank, joined
        keys = np.array([a * len(self.output) + b for a, b in self.merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.array([r for r, _ in self.merges.values()], np.int64)[order]
        self.made = np.array([joined for _, joined in self.merges.values()], np.int64)  # by rank

        # A token can be the result of merging its own bytes only if its parts can, and nothing
        # joins across them before.
        sound = self.rank < 0
        whole = np.flatnonzero(self.rank >= 0)
        whole = whole[np.argsort(self.rank[whole])]
        apart = self.apart(self.left[whole], self.right[whole], self.rank[whole])
        for token, fits in zip(whole.tolist(), apart.tolist()):
            sound[token] = fits and sound[self.left[token]] and sound[self.right[token]]
        self.tokens = {token: number for token, number in ids.items() if sound[number]}
        self.longest = max(map(len, self.tokens))

    def __reduce__(self):
        return _restored, (self.__dict__,)

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When each ``a`` and ``b`` merge, or NEVER."""
        key = a * len(self.output) + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether each ``a`` and ``b`` stay two tokens when the bytes of both are merged together.

        The merges of both are undone from the last to the first.  At each point, the tokens that
        touch at the border have existed side by side for a while; if they can merge, and would have
        before one of them was taken up by its own side, ``a`` and ``b`` are not the result.  With
        ``until``, merges across the border count only before this rank.
        """
        x, y = a.copy(), b.copy()
        x_taken = np.full(len(x), NEVER) if until is None else until.copy()
        y_taken = x_taken - 1  # a merge further left goes first if the ranks are equal
        good, open_ = np.ones(len(x), bool), np.arange(len(x))
        while len(open_):
            i, j = x[open_], y[open_]
            rank = self.rank_of(i, j)
            good[open_] = (rank >= x_taken[open_]) | (rank > y_taken[open_]) | (rank == NEVER)
            last_y = self.rank[j] >= self.rank[i]
            go = good[open_] & (np.maximum(self.rank[i], self.rank[j]) >= 0)
            right, left = open_[go & last_y], open_[go & ~last_y]
            y_taken[right] = self.rank[y[right]]
            y[right] = self.left[y[right]]
            x_taken[left] = self.rank[x[left]]
            x[left] = self.right[x[left]]
            open_ = open_[go]
        return good

    def proposed(self, word: bytes) -> list[int]:
        """The longest token at every place."""
        out, at, size, get = [], 0, len(word), self.tokens.get
        while at < size:
            end = min(size, at + self.longest)
            while (number := get(word[at:end])) is None:
                end -= 1
            out.append(number)
            at = end
        return out

    def merged_together(self, words: list[bytes]) -> list[np.ndarray]:
        """Tokens of many short words, one merge in every word at a time."""
        tokens = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        ranks = np.append(np.where(word[1:] == word[:-1], self.rank_of(tokens[:-1], tokens[1:]), NEVER), NEVER)
        ready: list[np.ndarray] = [None] * len(words)
        while len(tokens):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(ranks << 22 | np.arange(len(ranks)), first)  # the leftmost of equal ranks
            done = least >> 22 >= NEVER
            if done.any():
                last = np.append(first[1:], len(tokens))
                for k, a, b in zip(word[first[done]].tolist(), first[done].tolist(), last[done].tolist()):
                    ready[k] = tokens[a:b]
                left = np.repeat(~done, last - first)
                tokens, word, ranks = tokens[left], word[left], ranks[left]
                continue
            at = least & ((1 << 22) - 1)
            tokens[at] = self.made[ranks[at]]
            left = np.ones(len(tokens), bool)
            left[at + 1] = False
            tokens, word, ranks = tokens[left], word[left], ranks[left]
            at -= np.arange(len(at))
            for one in (at[at > 0] - 1, at[at < len(tokens) - 1]):
                ranks[one] = np.where(word[one] == word[one + 1], self.rank_of(tokens[one], tokens[one + 1]), NEVER)
            ranks[-1] = NEVER
        return ready

    def merged(self, word: bytes) -> list[int]:
        """Tokens after merging neighbours, the earliest merge and leftmost pair first."""
        tokens: list[int | None] = self.bytes[np.frombuffer(word, np.uint8)].tolist()
        size = len(tokens)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        waiting = [(self.merges[pair][0], k, *pair) for k, pair in enumerate(zip(tokens, tokens[1:])) if pair in self.merges]
        heapq.heapify(waiting)
        while waiting:
            _, k, a, b = heapq.heappop(waiting)
            other = after[k]
            if tokens[k] != a or other >= size or tokens[other] != b:
                continue
            tokens[k], tokens[other], after[k] = self.merges[a, b][1], None, after[other]
            if after[k] < size:
                before[after[k]] = k
            for at in (before[k], k):
                if at >= 0 and after[at] < size and (found := self.merges.get((tokens[at], tokens[after[at]]))):
                    heapq.heappush(waiting, (found[0], at, tokens[at], tokens[after[at]]))
        return [t for t in tokens if t is not None]

    def learn(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Packed token numbers of new words."""
        proposals = [[self.special[w]] if w in self.special else self.proposed(w) for w in words]
        sizes = np.array([len(p) for p in proposals], np.int64)
        tokens = np.array([t for p in proposals for t in p], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        same = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = np.unique(owner[same[~self.apart(tokens[same], tokens[same + 1])]])
        short = [k for k in wrong.tolist() if len(words[k]) <= LONGEST_KEPT]
        for at in range(0, len(short), TOGETHER):
            part = short[at:at + TOGETHER]
            for k, found in zip(part, self.merged_together([words[k] for k in part])):
                proposals[k] = found
        for k in wrong.tolist():
            if len(words[k]) > LONGEST_KEPT:
                proposals[k] = self.merged(words[k])
        return {w: np.array(p, np.int32).tobytes() for w, p in zip(words, proposals)}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token numbers of all texts of a slice, and how many each text has."""
        data, starts, first = split(column, self.special)
        ends = np.append(starts[1:], len(data))
        _, at, which = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        new = self.learn([w for w in words if w not in self])
        packed = [new.get(w) or self[w] for w in words]
        if len(self) + len(new) > MOST_WORDS:
            self.clear()
            new = dict(zip(words, packed))
        self.update((w, p) for w, p in new.items() if len(w) <= LONGEST_KEPT)
        sizes = np.array([len(p) // 4 for p in packed], np.int64)
        known = np.frombuffer(b"".join(packed), np.int32)
        return _gathered(known, np.cumsum(sizes) - sizes, sizes, which), np.add.reduceat(
            np.append(sizes[which], 0), np.minimum(first[:-1], len(which))) * (np.diff(first) > 0)

    def decode(self, tokens: np.ndarray) -> str:
        return b"".join(map(self.output.__getitem__, tokens.tolist())).decode(errors="replace")


def _restored(state: dict) -> BytePairs:
    model = BytePairs.__new__(BytePairs)
    model.__dict__.update(state)
    return model


def _gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray) -> np.ndarray:
    """``values[starts[k]:starts[k] + sizes[k]]`` for every k in ``which``, put together."""
    size = sizes[which]
    ends = np.cumsum(size)
    return values[np.repeat(starts[which] - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


def split(column: pa.Array, special: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 bytes of a slice, the first byte of every word, and the first word of every row.

    A word is an English contraction's ending, or a run of letters, of numbers or of signs, with one
    space before it if there is one, or a run of white space; the last white space before a word is
    a word of its own unless it is such a space.
    """
    data, offsets = text_bytes(column)
    raw = data.tobytes()
    chars = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    n = len(chars)
    place = np.cumsum((data & 0xC0) != 0x80) if len(data) > n else np.arange(1, len(data) + 1)
    char_of = np.append(place - 1, n)  # character of every byte
    edge = np.zeros(n + 1, bool)
    edge[char_of[offsets]] = True
    marks = [m.span() for token in special for m in re.finditer(re.escape(token), raw)]
    for a, b in marks:
        edge[char_of[[a, b]]] = True

    kind = _classes()[chars]
    start = edge[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    # White space before a word: its last character stands alone, or joins the word if it is a space.
    begins = np.flatnonzero(start[1:] & (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:-1]) + 1
    start[begins - 1] = True
    start[begins[chars[begins - 1] == 32]] = False
    # Endings 's 't 'm 'd 're 've 'll, where a word would start with the apostrophe.
    at = np.flatnonzero((chars == 39) & start)
    padded = np.concatenate([np.where(edge[:-1], chars + np.uint32(1 << 24), chars), np.zeros(2, np.uint32)])
    one, two = padded[at + 1], padded[at + 2]
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    short = np.isin(one, [ord(c) for c in "stmd"])
    start[at[long | short] + 1] = False
    after = np.concatenate([at[short] + 2, at[long] + 3])
    start[after[after < n]] = True
    for a, b in marks:
        start[char_of[a] + 1:char_of[b]] = False

    byte_at = np.flatnonzero((data & 0xC0) != 0x80) if len(data) > n else None
    starts = np.flatnonzero(start)
    starts = starts if byte_at is None else byte_at[starts]
    return data, starts, np.searchsorted(starts, offsets)


def load(path: str | None = None) -> BytePairs:
    """Read a tokenizer file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), encoding="utf-8") as file:
        return BytePairs(file.read())


def _schema(rows: DataFrame, more: str) -> str:
    return ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema] + [more])


def encode(documents: DataFrame, model: BytePairs) -> DataFrame:
    """``documents`` with ``tokens``, the token numbers of every whole text (replaced if it exists)."""
    rows = documents.drop("tokens")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(part: pa.RecordBatch) -> dict:
        texts = part.column("text")
        tokens, counts = shared.value.encode(texts)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(tokens),
                                         mask=texts.is_null())
        return dict(zip(part.schema.names, part.columns)) | {"tokens": lists}

    return map_slices(rows, "text", _schema(rows, "tokens array<int>"), run, ENCODED_BYTES)


def token_slices(batch: pa.RecordBatch, limit: int = DECODED_TOKENS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` tokens, or one row with more."""
    ends, at = batch.column("tokens").offsets.to_numpy(), 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def decode(encoded: DataFrame, model: BytePairs) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``tokens`` stand for (replaced if it exists)."""
    rows = encoded.drop("decoded")
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for part in (part for batch in batches for part in token_slices(batch)):
            lists = part.column("tokens")
            values, ends = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = [shared.value.decode(values[a:b]) if there else None
                     for a, b, there in zip(ends, ends[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_pydict(dict(zip(part.schema.names, part.columns)) | {"decoded": pa.array(texts, pa.string())})

    return rows.mapInArrow(run, _schema(rows, "decoded string"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every whole document's tokens, and the digest of the text decoded from them."""
    model = load()
    found = decode(encode(read_table(spark, data_dir, "documents").select("doc_id", "text"), model).drop("text"), model)
    numbers = F.array_join(F.col("tokens").cast("array<string>"), ",")
    return found.select("doc_id", F.coalesce(F.size("tokens"), F.lit(0)).cast("long").alias("n_tokens"),
                        *(F.sha2(F.coalesce(c, F.lit("")), 256).alias(name)
                          for name, c in (("ids_sha256", numbers), ("decoded_sha256", F.col("decoded")))))
