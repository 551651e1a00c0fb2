"""Benchmark items that leak into a corpus, found by greedy string tiling.

An item and a document are compared as sequences of words, without case and
punctuation. Windows of a few words whose rolling (Karp-Rabin) hashes agree are
the seeds; runs of seeds on one diagonal are the matches. The longest match is
marked again and again, always without overlap, until none of the least length
is left. An item has leaked if the marked tiles cover enough of it, whatever
their order in the document: moved passages count as well.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table
from revsight.llm.wordhash import PUNCTUATION, Words, hash_words, row_blocks, shingles, text_buffers

#: Windows of items that are compared with texts at a time, about.
PIECE = 1 << 21


def tile(item_at: np.ndarray, text_at: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (item position, text position, words) from seeds of
    ``size`` words: pairs of positions at which both have the same window."""
    order = np.lexsort((item_at, text_at - item_at))
    i, j = item_at[order], text_at[order]
    breaks = np.flatnonzero((np.diff(i) != 1) | (np.diff(j - i) != 0)) + 1
    starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(i)]])
    # Longest first; of equal ones the first in the item, then in the text.
    matches = [(-int(e - s + size - 1), int(i[s]), int(j[s])) for s, e in zip(starts, ends)]
    heapq.heapify(matches)
    used_item, used_text, tiles = set(), set(), []
    while matches:
        length, a, b = heapq.heappop(matches)
        free = [k for k in range(-length) if a + k not in used_item and b + k not in used_text]
        if len(free) == -length:
            tiles.append((a, b, -length))
            used_item.update(range(a, a - length))
            used_text.update(range(b, b - length))
            continue
        run = 0  # what earlier tiles left of the match comes back as shorter matches
        for at, k in enumerate(free):
            run = run + 1 if at and free[at - 1] == k - 1 else 1
            if (at + 1 == len(free) or free[at + 1] != k + 1) and run >= size:
                heapq.heappush(matches, (-run, a + k - run + 1, b + k - run + 1))
    return tiles


def _words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    data, offsets = text_buffers(pc.utf8_lower(pc.fill_null(texts, "")))
    for lo, hi in row_blocks(offsets):
        yield lo, hi, hash_words(data, offsets[lo:hi + 1], PUNCTUATION)


def _windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and position within the row of each window of ``size`` words."""
    hashes, first = shingles(words, size)
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return hashes, rows, np.arange(len(hashes)) - first[rows]


class Seeds:
    """Windows of ``size`` words of the items that are looked for by such windows.

    They are kept twice: in order of hash, to find them in a text, and item by item."""

    def __init__(self, size: int, hashes: np.ndarray, item: np.ndarray, at: np.ndarray, least: np.ndarray):
        self.size, self.least = size, least
        self.of_item, self.first = hashes, np.searchsorted(item, np.arange(len(least) + 1))
        order = np.argsort(hashes, kind="stable")
        self.hash, self.item, self.at = hashes[order], item[order], at[order]

    def leaks(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Row, item, marked words and number of tiles for each leak into one of the texts."""
        hashes, rows, at = _windows(words, self.size)
        hit = np.flatnonzero(self.hash[np.minimum(np.searchsorted(self.hash, hashes), len(self.hash) - 1)] == hashes)
        hit = hit[np.lexsort((hashes[hit], rows[hit]))]
        hashes, rows, at = hashes[hit], rows[hit], at[hit]
        for row, item in self._hopeful(hashes, rows):
            lo, hi = np.searchsorted(rows, (row, row + 1))
            wanted = self.of_item[self.first[item]:self.first[item + 1]]
            left, right = (np.searchsorted(hashes[lo:hi], wanted, side=side) for side in ("left", "right"))
            tiles = tile(np.repeat(np.arange(len(wanted)), right - left), at[lo + _ranges(left, right)], self.size)
            if (marked := sum(n for *_, n in tiles)) >= self.least[item]:
                yield row, item, marked, len(tiles)

    def _hopeful(self, hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Rows and items whose common windows, wherever they stand in the text, cover enough of the item.

        A phrase that many items share brings a text together with all of them; most of these pairs end here. One text
        has each window of the items at most once, so a piece is never larger than ``PIECE`` or all windows."""
        once = np.flatnonzero(np.concatenate([[True], (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])])) if len(rows) else rows
        rows, left, right = rows[once], *(np.searchsorted(self.hash, hashes[once], side=side) for side in ("left", "right"))
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        before = np.concatenate([[0], np.cumsum(right - left)])
        ends, lo = np.append(starts[1:], len(rows)), 0
        while lo < len(starts):
            hi = max(lo + 1, int(np.searchsorted(before[ends], before[starts[lo]] + PIECE, side="right")))
            part = slice(starts[lo], ends[hi - 1])
            seed = _ranges(left[part], right[part])
            pair = np.repeat(rows[part], (right - left)[part]) * len(self.least) + self.item[seed]
            order = np.lexsort((self.at[seed], pair))
            pair, place = pair[order], self.at[seed][order]
            first = np.flatnonzero(np.diff(pair, prepend=-1))
            covered = np.minimum(np.diff(place, append=0), self.size)  # words up to the next window
            covered[np.append(first[1:], len(pair)) - 1] = self.size
            found = pair[first]
            enough = np.add.reduceat(covered, first) >= self.least[found % len(self.least)]
            yield from ((int(p) // len(self.least), int(p) % len(self.least)) for p in found[enough])
            lo = hi


def _ranges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The numbers of all ranges from ``left`` to ``right``, one range after another."""
    times = right - left
    return np.arange(times.sum()) + np.repeat(left - np.cumsum(times) + times, times)


def _matches(docs: DataFrame, items: pa.Table, seed_words: int, min_coverage: float) -> DataFrame:
    """Leaks of one block of items into all documents."""
    found = {w: [] for w in range(1, seed_words + 1)}
    sizes = []
    for lo, _, words in _words(items.column("text").combine_chunks()):
        sizes.append(np.diff(words.first))
        window = np.minimum(sizes[-1], seed_words)  # short items are looked for as a whole
        for w in np.unique(window[window > 0]).tolist():
            hashes, rows, at = _windows(words, w)
            own = window[rows] == w
            found[w].append((hashes[own], rows[own] + lo, at[own]))
    size = np.concatenate(sizes)
    seeds = [Seeds(w, *(np.concatenate(c) for c in zip(*parts)), min_coverage * size) for w, parts in found.items() if parts]
    ids = items.column("item_id").combine_chunks()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaks = [(lo + row, *leak) for lo, _, words in _words(batch.column("text")) for s in seeds for row, *leak in s.leaks(words)]
            doc, item, marked, tiles = np.array(leaks, np.int64).reshape(-1, 4).T
            yield pa.record_batch([pc.take(batch.column("doc_id"), pa.array(doc)), pc.take(ids, pa.array(item)), pa.array(marked),
                                   pa.array(size[item].astype(np.int64)), pa.array(tiles)],
                                  ["doc_id", "item_id", "marked_words", "item_words", "tiles"])

    kinds = docs.schema["doc_id"].dataType.simpleString(), {"int64": "long", "int32": "int"}.get(str(ids.type), "string")
    return docs.mapInArrow(search, f"doc_id {kinds[0]}, item_id {kinds[1]}, marked_words long, item_words long, tiles long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text", seed_words: int = 5,
                    min_coverage: float = 0.6, block_bytes: int = 32 << 20) -> DataFrame:
    """One row for each pair of a document and an item of which at least
    ``min_coverage`` has leaked: ``doc_id, item_id, marked_words, item_words,
    tiles, coverage``.

    The benchmark is compared in blocks of about ``block_bytes`` of text, each
    sent to all executors; every block is compared with every document. Items
    of fewer than ``seed_words`` words have leaked where all their words stand in
    a row, in texts of any length. NULL and empty texts or items leak nothing. Rows with
    equal ids are compared row by row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).where(
        F.col("text").rlike(r"[\p{L}\p{N}]"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        if block.num_rows:
            found.append(_matches(rows, block, seed_words, min_coverage))
    if not found:
        kinds = [f"{f.name} {f.dataType.simpleString()}" for f in (rows.schema["doc_id"], items.schema["item_id"])]
        leaks = docs.sparkSession.createDataFrame([], ", ".join(kinds) + ", marked_words long, item_words long, tiles long")
    else:
        leaks = functools.reduce(DataFrame.unionAll, found)
    return leaks.withColumn("coverage", F.col("marked_words") / F.col("item_words"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of the corpus contain which benchmark items."""
    return benchmark_leaks(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
