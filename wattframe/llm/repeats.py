"""Long passages that occur more than once, removed word by word.

A passage is a window of 35 consecutive words of one text.  Every word under a window that also
starts anywhere else, in the same text or another, is removed.

Wherever two equal windows lie, each holds a whole one of the fixed blocks of 18 words that its text
is cut into.  So the blocks are indexed, and every rolling window of 18 words of every text probes
the index: a block that occurs only once cannot be part of a repeat.  Hits are extended to the
windows of 35 words around them, which are counted exactly by their 64-bit hashes.

Probes are packed into arrays, one for each range of hashes, with no more than two equal ones from
each array, so neither their number nor a frequent passage burdens a single task.

Null, empty and short texts hold no window and lose nothing.  Every row is a text of its own, also where
its ``doc_id`` is missing or repeated; a text that is there twice is a repeat of itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.words import map_slices, slices, split_words
from wattframe.session import materialize
from wattframe.sources.tables import read_table

WINDOW = 35
BLOCK = (WINDOW + 1) // 2
RANGE_BYTES = 32 << 20  # bytes of text for each range of hashes
LEAST_RANGES = 256
HELD = 3_000_000  # probes held by a task before they are passed on
KEY = ["id", "digest"]  # rows that agree on both have the same text, and so the same repeats


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
                            F.xxhash64("text").alias("digest"))


def _at_most_two(x: np.ndarray) -> np.ndarray:
    """Sorted values, each no more than twice."""
    x = np.sort(x)
    keep = np.ones(len(x), bool)
    keep[2:] = x[2:] != x[:-2]
    return x[keep]


def _pack(x: np.ndarray) -> bytes:
    """Sorted 32-bit values by byte place, which compresses well."""
    return np.ascontiguousarray(x.astype(">u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(">u4").ravel().astype(np.uint32)


def _blocks_of(w) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of block length, and which of them are blocks: first word, hash, whether a block."""
    at, hashes = w.windows(BLOCK)
    return at, hashes, (at - w.first[w.rows()[at]]) % BLOCK == 0


def _repeated_blocks(documents: DataFrame, bits: int) -> DataFrame:
    """Hashes, cut to ``bits`` + 32 bits, of the indexed blocks that at least two windows have."""
    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            probes, blocks = (np.concatenate([h[k] for h in held]) >> np.uint64(32 - bits) for k in (0, 1))
            probes, blocks = _at_most_two(probes), np.unique(blocks)
            held.clear()
            edges = np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32)
            cuts = [np.searchsorted(x, edges) for x in (probes, blocks)]
            full = np.flatnonzero(np.diff(cuts[0]))
            packed = [[_pack((x[c[k]:c[k + 1]] & np.uint64(0xFFFFFFFF))) for k in full] for x, c in zip((probes, blocks), cuts)]
            return pa.RecordBatch.from_pydict({"part": pa.array(full.astype(np.int32)), "probes": pa.array(packed[0], pa.binary()),
                                               "blocks": pa.array(packed[1], pa.binary())})

        for batch in batches:
            for part in slices(batch, "text"):
                _, hashes, is_block = _blocks_of(split_words(part.column("text")))
                held.append((hashes, hashes[is_block]))
                if sum(len(h[0]) for h in held) >= HELD:
                    yield flush()
        if held:
            yield flush()

    def match(table: pa.Table) -> pa.Table:
        probes, blocks = (np.concatenate([_unpack(x) for x in table.column(c).to_pylist()]) for c in ("probes", "blocks"))
        probes, blocks = np.sort(probes), np.unique(blocks)
        count = np.searchsorted(probes, blocks, side="right") - np.searchsorted(probes, blocks)
        part = table.column("part")[0].as_py()
        return pa.table({"hash": pa.array((part << 32) + blocks[count > 1].astype(np.int64))})

    packed = documents.select("text").mapInArrow(probe, "part int, probes binary, blocks binary")
    return packed.groupBy("part").applyInArrow(match, "hash long")


def _keys(part: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: part.column(name).take(pa.array(rows)) for name in KEY}


def _own_blocks(documents: DataFrame, bits: int) -> DataFrame:
    def run(part: pa.RecordBatch) -> dict:
        w = split_words(part.column("text"))
        at, hashes, is_block = _blocks_of(w)
        at, hashes = at[is_block], hashes[is_block] >> np.uint64(32 - bits)
        rows = w.rows()[at]
        return {**_keys(part, rows), "at": pa.array((at - w.first[rows]).astype(np.int32)),
                "hash": pa.array(hashes.astype(np.int64))}

    return map_slices(documents.select(*KEY, "text"), "text", "id long, digest long, at int, hash long", run)


def _windows_around(documents: DataFrame) -> DataFrame:
    """Windows that hold a repeated block (``blocks``: their first words)."""
    def run(part: pa.RecordBatch) -> dict:
        w = split_words(part.column("text"))
        lists = part.column("blocks")
        counts = np.diff(lists.offsets.to_numpy())
        blocks = np.repeat(w.first[:-1], counts) + lists.flatten().to_numpy()
        total = np.concatenate([[0], np.cumsum(np.bincount(blocks, minlength=len(w.starts) + 1))])
        at, hashes = w.windows(WINDOW)
        near = total[at + WINDOW - BLOCK + 1] > total[at]
        at, hashes = at[near], hashes[near]
        rows = w.rows()[at]
        return {**_keys(part, rows), "at": pa.array((at - w.first[rows]).astype(np.int32)),
                "hash": pa.array(hashes.view(np.int64))}

    return map_slices(documents, "text", "id long, digest long, at int, hash long", run)


def _repeated_windows(documents: DataFrame) -> DataFrame:
    """Per keyed text with repeats: the first words of all windows that start elsewhere too."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(LEAST_RANGES - 1, size // RANGE_BYTES).bit_length()
    repeated = materialize(_repeated_blocks(documents, bits), "blocks")
    hits = _own_blocks(documents, bits).join(repeated, "hash", "left_semi").groupBy(*KEY).agg(F.collect_list("at").alias("blocks"))
    windows = materialize(_windows_around(documents.select(*KEY, "text").join(hits, KEY)), "windows")
    often = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return windows.join(often, "hash", "left_semi").groupBy(*KEY).agg(F.collect_list("at").alias("windows"))


def without_repeats(documents: DataFrame) -> DataFrame:
    """Words left of every text: doc_id, n_words, n_removed, and ``kept``, the other words joined by spaces."""
    documents = _keyed(documents)
    rows = documents.join(materialize(_repeated_windows(documents), "repeats"), KEY, "left").drop(*KEY)

    def run(part: pa.RecordBatch) -> dict:
        sizes, removed, kept = [], [], []
        for text, windows in zip(part.column("text").to_pylist(), part.column("windows")):
            words = (text or "").encode().split()
            sizes.append(len(words))
            if windows.is_valid:
                edge = np.zeros(len(words) + 1, np.int64)
                at = windows.values.to_numpy()
                np.add.at(edge, at, 1)
                np.add.at(edge, at + WINDOW, -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edge)[:-1] == 0)]
            removed.append(sizes[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return {"doc_id": part.column("doc_id"), "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                "kept": pa.array(kept, pa.string())}

    return map_slices(rows, "text", "doc_id long, n_words long, n_removed long, kept string", run)


def repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and removed words of every document, and a digest of what is kept."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
