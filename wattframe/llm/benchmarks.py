"""Benchmark questions inside documents, also when their numbers, names or units were changed.

Texts are brought to templates: words in lower case without punctuation, with numbers, units after
numbers and names replaced by a placeholder of their type.  Windows of template words are hashed
and joined with those of the benchmark items.  Where windows meet, the values behind the
placeholders are compared: one substitution must turn the item's values that were changed into the
document's, or only windows with all of the item's own values match.  A document holds an item if
matching windows cover at least half of the item's words.

Items with fewer words than a window are matched as a whole if they have five words or more;
shorter ones, and null or empty texts, match nothing.  Repeated rows are reported each.

The windows of the items are sent to every task.  Their number is checked first: larger benchmarks
are cut into parts of bounded size, and the documents are scanned once for each part.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import SPACES, Words, hash_spans, lowered, map_slices, mix, split_words
from wattframe.sources.tables import read_table

WINDOW = 8
LEAST_WORDS = 5
LEAST_COVERED = 0.5
MOST_BYTES = 32 << 20  # text of benchmark items sent to the tasks at once
NUMBER, UNIT, NAME = 1, 2, 3
UNITS = """mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg lb lbs oz gram grams kilogram kilograms
pound pounds ounce ounces ton tons tonne tonnes ml cl l liter liters litre litres gallon gallons cup cups s sec
second seconds min minute minutes h hour hours day days week weeks month months year years cent cents dollar dollars
euro euros usd eur percent degree degrees mph kmh w kw kwh mw v a hz j kj cal kcal""".split()

SEPARATORS = SPACES.copy()
SEPARATORS[[ord(c) for c in string.punctuation]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[ord(c) for c in ".!?:\n\""]] = True
_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_BITS = 22  # windows are looked up by their first bits before the exact search


def _hash_words(words: list[str]) -> np.ndarray:
    return np.sort(split_words(pa.array([" ".join(words)])).hashes)


_UNIT_HASHES = _hash_words(UNITS)


def _count(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks)])
    return total[ends] - total[starts]


def templates(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Template words of every text, with the hash of the value and the type (0: plain) of each."""
    w = split_words(texts, SEPARATORS)
    starts, ends, rows, data = w.starts, w.ends, w.rows(), w.data
    if not len(starts):
        return w, w.hashes, np.zeros(0, np.int8)
    number = _DIGITS[data[starts]]
    same_row = np.concatenate([[False], rows[1:] == rows[:-1]])
    previous_end = np.concatenate([[0], ends[:-1]])
    inside = same_row & number & np.concatenate([[False], number[:-1]]) & (starts == previous_end + 1)
    inside &= np.isin(data[np.minimum(previous_end, len(data) - 1)], [ord("."), ord(",")])
    kept = np.flatnonzero(~inside)  # 1,234.5 is one number
    ends = ends[np.append(kept[1:], len(ends)) - 1]
    starts, number, same_row, first = starts[kept], number[kept], same_row[kept], np.searchsorted(kept, w.first)
    values = hash_spans(lowered(data), starts, ends)
    kinds = np.where(number, NUMBER, 0).astype(np.int8)
    after_number = np.flatnonzero(same_row & ~number & np.concatenate([[False], number[:-1]]))
    kinds[after_number[np.isin(values[after_number], _UNIT_HASHES)]] = UNIT
    second = data[np.minimum(starts + 1, len(data) - 1)]
    capital = same_row & _UPPER[data[starts]] & (ends - starts > 1) & ~_UPPER[second]
    capital &= _count(_STOPS[data], np.concatenate([[0], ends[:-1]]), starts) == 0
    kinds[capital] = NAME
    hashes = np.where(kinds > 0, mix(kinds.astype(np.uint64)), values)
    return Words(data, starts, ends, first, hashes), values, kinds


@dataclass
class Index:
    """Template windows of benchmark items: sorted hashes with item and first word, by window length."""

    items: list[int]
    values: list[np.ndarray]
    kinds: list[np.ndarray]
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, items: list[int], texts: list[str]) -> Index:
        w, values, kinds = templates(pa.array(texts, pa.string()))
        sizes, rows, windows = np.diff(w.first), w.rows(), {}
        for n in sorted({min(int(s), WINDOW) for s in sizes if s >= LEAST_WORDS}):
            at, hashes = w.windows(n)
            fits = np.minimum(sizes[rows[at]], WINDOW) == n
            at, hashes = at[fits], hashes[fits]
            order = np.argsort(hashes, kind="stable")
            near = np.zeros(1 << _BITS, bool)
            near[hashes >> np.uint64(64 - _BITS)] = True
            windows[n] = hashes[order], rows[at][order], (at - w.first[rows[at]])[order], near
        cut = list(zip(w.first, w.first[1:]))
        return cls(items, [values[a:b] for a, b in cut], [kinds[a:b] for a, b in cut], windows)


def _consistent(item: np.ndarray, found: np.ndarray) -> bool:
    """Whether one substitution turns every value of ``item`` into the value beside it."""
    return len(set(zip(item.tolist(), found.tolist()))) == len(np.unique(item))


def _covered(index: Index, item: int, n: int, at: np.ndarray, places: np.ndarray, values: np.ndarray) -> float:
    """Share of an item's words under unchanged or consistent windows; windows lie at ``places`` in the document."""
    own, kinds = index.values[item], index.kinds[item]
    steps = np.arange(n)
    here, there = at[:, None] + steps, places[:, None] + steps
    changed = (kinds[here] > 0) & (own[here] != values[there])
    copied = here[~changed.any(axis=1)].ravel()
    shift, best = places - at, 0.0
    for group in [np.ones(len(at), bool), np.zeros(len(at), bool), *(shift == s for s in np.unique(shift))]:
        a, b, new = here[group], there[group], changed[group]
        words = np.union1d(a, copied)
        if (kinds[words] == 0).sum() >= min(LEAST_WORDS, n) - 1 and _consistent(own[a[new]], values[b[new]]):
            best = max(best, len(words) / len(own))
            if group.all():
                break
    return best


def _search(documents: DataFrame, index: Index) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(part: pa.RecordBatch) -> dict:
        idx, out = shared.value, {"row": [], "item_id": [], "covered": []}
        w, values, _ = templates(part.column("text"))
        rows = w.rows()
        for n, (hashes, items, places, near) in idx.windows.items():
            at, found = w.windows(n)
            maybe = near[found >> np.uint64(64 - _BITS)]
            at, found = at[maybe], found[maybe]
            low, high = np.searchsorted(hashes, found), np.searchsorted(hashes, found, side="right")
            count = high - low
            hit = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(at, count)
            key = rows[at] * len(idx.items) + items[hit]
            order = np.argsort(key, kind="stable")
            for group in np.split(order, np.flatnonzero(np.diff(key[order])) + 1) if len(order) else ():
                item = int(items[hit[group[0]]])
                share = _covered(idx, item, n, places[hit[group]], at[group], values)
                if share >= LEAST_COVERED:
                    for name, value in zip(out, (int(rows[at[group[0]]]), idx.items[item], share)):
                        out[name].append(value)
        return {"doc_id": part.column("doc_id").take(pa.array(out["row"], pa.int64())),
                "item_id": pa.array(out["item_id"], pa.int64()), "covered": pa.array(out["covered"], pa.float64())}

    return map_slices(documents.select("doc_id", "text"), "text", "doc_id long, item_id long, covered double", run)


def find_items(documents: DataFrame, benchmark: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """Every document row and benchmark item that it holds: doc_id, item_id, covered (share of its words)."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + 2 * size // most_bytes if size > most_bytes else 1
    found = None
    for k in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == k).collect()
        more = _search(documents, Index.of([r.item_id for r in rows], [r.text for r in rows]))
        found = more if found is None else found.unionByName(more)
    return found


def without_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item; rows with a null ``doc_id`` are kept."""
    return documents.join(find_items(documents, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *documents.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item's words that they hold."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
