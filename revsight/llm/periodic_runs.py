"""Periodic runs: stretches of a text that repeat the same few words again and again.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
equal) that covers at least three periods and can't be extended on either side.
Runs are found from squares (two equal neighbours ``q`` words long) in an
enhanced suffix array, that is suffix order, its inverse and the lengths of
common prefixes:

* suffixes that share exactly ``q`` words at least form an interval of the order;
* where the last square of a run begins, the suffixes there and ``q`` words on lie
  in one interval of depth ``q``, but in different parts of it, so it is enough to
  look from the suffixes outside its largest part, and to ask the inverse order
  whether the suffix ``q`` words before or after is in the interval, too;
* each such square is rotated to the left as long as its words agree, and squares
  that end in the same run are merged under the smallest period.

Only intervals are listed, no suffix tree is built. Every text is handled by
itself, so the work needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.llm.wordhash import Words, hash_words, row_blocks, shingles, text_buffers

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def suffix_arrays(codes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix order of all words, its inverse, and how many words each suffix shares
    with the one before it in this order. Suffixes end with their row; words of
    different rows must have different ``codes``."""
    n = len(codes)
    end = np.searchsorted(row, row, side="right")
    at, rank, ranks, known = np.arange(n), codes.astype(np.int64), [], 1
    while True:
        unique, rank = np.unique(rank, return_inverse=True)
        if len(unique) == n:
            break
        ranks.append(rank.astype(np.int32))
        following = np.zeros(n, np.int64)
        inside = at + known < end
        following[inside] = rank[at[inside] + known] + 1
        rank, known = rank << 32 | following, 2 * known
    order = np.empty(n, np.int64)
    order[rank] = at
    one, other = order[:-1], order[1:]
    common = np.zeros(max(n - 1, 0), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(one, other) + common < np.maximum(end[one], end[other]))
        inside = inside[ranks[level][one[inside] + common[inside]] == ranks[level][other[inside] + common[inside]]]
        common[inside] += 1 << level
    return order, rank, np.concatenate([[0], common])


def smaller_parts(common: np.ndarray) -> np.ndarray:
    """All parts but the largest of each interval of at least three suffixes: rows of
    first and last + 1 place of the part, first and last place of the interval, depth."""
    parts: list[tuple[int, int, int, int, int]] = []
    shared = np.flatnonzero(common)
    if not len(shared):
        return np.zeros((0, 5), np.int64)
    breaks = np.flatnonzero(np.diff(shared) > 1) + 1
    for places in np.split(shared, breaks):
        first = int(places[0])
        open_intervals: list[tuple[int, int, list[int]]] = []
        for place, depth in enumerate([*common[places].tolist(), 0], first):
            left = place - 1
            while open_intervals and open_intervals[-1][0] > depth:
                deep, left, cuts = open_intervals.pop()
                if place - left > 2:
                    edges = [left, *cuts, place]
                    sizes = [b - a for a, b in zip(edges, edges[1:])]
                    largest = sizes.index(max(sizes))
                    parts += [(edges[k], edges[k + 1], left, place - 1, deep) for k in range(len(sizes)) if k != largest]
            if open_intervals and open_intervals[-1][0] == depth:
                open_intervals[-1][2].append(place)
            elif depth:
                open_intervals.append((depth, left, [place]))
    return np.array(parts, np.int64).reshape(-1, 5)


def last_squares(codes: np.ndarray, order: np.ndarray, inverse: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Start and period of the squares that end a run of at least three periods."""
    size = parts[:, 1] - parts[:, 0]
    which = np.repeat(np.arange(len(parts)), size)
    place = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size) + parts[which, 0]
    low, high, period = parts[which, 2], parts[which, 3], parts[which, 4]
    n, found = len(codes), []
    for start in (order[place], order[place] - period):
        fits = np.flatnonzero((start >= period) & (start + period < n))
        s, q = start[fits], period[fits]
        inside = np.ones(len(s), bool)
        for suffix in (s - q, s, s + q):
            inside &= (inverse[suffix] >= low[fits]) & (inverse[suffix] <= high[fits])
        s, q = s[inside], q[inside]
        after = s + 2 * q
        ends = (after >= n) | (codes[np.minimum(after, n - 1)] != codes[s + q])
        found.append(np.column_stack([s[ends], q[ends]]))
    return np.unique(np.concatenate(found), axis=0)


def rotate_left(codes: np.ndarray, start: int, period: int) -> int:
    """The first place up to which a square at ``start`` can be rotated to the left."""
    step = 64
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, step = low, 2 * step
    return 0


def find_runs(codes: np.ndarray, row: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run of at least ``min_words`` words and three periods."""
    order, inverse, common = suffix_arrays(codes, row)
    squares = last_squares(codes, order, inverse, smaller_parts(common))
    by_end: dict[int, list[tuple[int, int]]] = {}
    for start, period in squares[np.argsort(squares[:, 1], kind="stable")].tolist():
        same_end = by_end.setdefault(start + 2 * period, [])
        if any(first <= start and period % smaller == 0 for first, smaller in same_end):
            continue  # a multiple of the period of a known run
        same_end.append((rotate_left(codes, start, period), period))
    return sorted((first, end - first, period) for end, runs in by_end.items() for first, period in runs
                  if end - first >= max(min_words, 3 * period))


def _runs_by_row(words: Words, n_rows: int, min_words: int) -> dict[int, list[tuple[int, int, int]]]:
    # A run repeats two thirds of its words one period later: only texts that have so many words twice can hold one.
    probe, first = shingles(words, -(-2 * min_words // 3))
    row = np.repeat(np.arange(n_rows, dtype=np.uint64), np.diff(first))
    keys = np.sort(row << np.uint64(32) | probe >> np.uint64(32))
    twice = np.zeros(n_rows, bool)
    twice[(keys[1:][keys[1:] == keys[:-1]] >> np.uint64(32)).astype(np.int64)] = True
    chosen = np.flatnonzero(twice[words.row]) if len(words.row) else np.zeros(0, np.int64)
    found: dict[int, list[tuple[int, int, int]]] = {}
    if not len(chosen):
        return found
    row, hashes = words.row[chosen], words.hash[chosen]
    by_word = np.lexsort((hashes, row))
    new = np.ones(len(by_word), bool)
    new[1:] = (row[by_word[1:]] != row[by_word[:-1]]) | (hashes[by_word[1:]] != hashes[by_word[:-1]])
    codes = np.empty(len(by_word), np.int64)
    codes[by_word] = np.cumsum(new)
    for start, length, period in find_runs(codes, row, min_words):
        r = int(row[start])
        found.setdefault(r, []).append((int(chosen[start] - words.first[r]), length, period))
    return found


def collapse_runs(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs``: its runs of at
    least ``min_words`` words and three periods (start word, length and period in
    words, by start, then period), and its words joined by single spaces, without those that any
    run contains after its first period.

    Words are separated by ASCII white space. NULL and empty texts have no words,
    no runs and an empty ``collapsed``. Rows are judged one by one, so repeated rows
    and ids, other columns and empty tables make no difference. A text takes about
    100 bytes of memory a word while it is searched."""
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            for lo, hi in row_blocks(offsets):
                words = hash_words(data, offsets[lo:hi + 1])
                runs = _runs_by_row(words, hi - lo, min_words)
                kept = []
                for r in range(hi - lo):
                    parts = data[offsets[lo + r]:offsets[lo + r + 1]].tobytes().split()
                    if r in runs:
                        stays = np.ones(len(parts), bool)
                        for start, length, period in runs[r]:
                            stays[start + period:start + length] = False
                        parts = [parts[k] for k in np.flatnonzero(stays)]
                    kept.append(b" ".join(parts))
                rows = [[{"start": s, "length": n, "period": q} for s, n, q in runs.get(r, [])] for r in range(hi - lo)]
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(lo, hi - lo), "n_words": np.diff(words.first),
                                       "runs": pa.array(rows, RUNS), "collapsed": pa.array(kept, pa.binary()).cast(pa.string())})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(collapse, f"doc_id {kind}, n_words long, "
                                     "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run that repeats its period most often
    (ties: smallest start, then period; NULL without runs), how often in
    thousandths, and digests of all runs and of the collapsed text."""
    # Ratios of whole numbers below 2^26 differ as doubles wherever they differ.
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    return collapse_runs(docs).withColumn("top", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("top.start")).alias("start"), F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
