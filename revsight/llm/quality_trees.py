"""A quality classifier: gradient-boosted trees over document statistics.

Statistics of each text (sizes, character classes, repetition, shape of words
and lines) are computed in vectorised form on the executors. Trees are grown
on histograms: each statistic is cut into at most 64 bins, and a node's best
split is read off the sums of gradients per bin. A fitted ensemble is a set of
flat arrays, so a batch of rows walks down all trees without Python loops over
rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, in_holdout, labelled_sample
from revsight.llm.wordhash import SPACE, hash_words, row_blocks, shingles, text_buffers

LETTERS = [*range(65, 91), *range(97, 123), *range(128, 256)]
#: Byte values whose share of the text is a statistic.
CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "blank": (32, 9), "line": (10,),
    "symbol": b"#*$%&|<>", "stop": b".!?", "comma": b",;:", "shout": b"!", "beyond_ascii": range(128, 256),
    "bracket": b"()[]{}", "quote": b"\"'`", "mark": b"@/\\=+_~^",
}
STATISTICS = (*CLASSES, "log_bytes", "log_words", "word_bytes", "word_spread", "long_words", "distinct_words",
              "word_entropy", "distinct_shingles", "line_words", "distinct_lines", "letters_inside")


def _per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the ranges between consecutive offsets."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=float)])
    return sums[first[1:]] - sums[first[:-1]]


def _distinct(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of distinct hashes in each row, and the entropy of their
    frequencies. A block's row number and 44 bits of hash make one sort key."""
    n = len(first) - 1
    rows = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first))
    key = np.sort(rows << np.uint64(44) | hashes >> np.uint64(20))
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    at = np.flatnonzero(new)
    r = (key[at] >> np.uint64(44)).astype(np.int64)
    times = np.diff(np.append(at, len(key)))
    share = times / np.maximum(np.diff(first), 1)[r]
    return np.bincount(r, minlength=n), np.bincount(r, -share * np.log(share), minlength=n)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; all sizes of an empty text are 0."""
    data, offsets = text_buffers(texts)
    member = np.zeros((256, len(CLASSES)))
    for j, values in enumerate(CLASSES.values()):
        member[list(values), j] = 1
    letters = np.zeros(256, np.uint8)
    letters[LETTERS] = 1
    line_feed = ~np.zeros(256, bool)
    line_feed[10] = False
    blocks = []
    for lo, hi in row_blocks(offsets):
        first = offsets[lo:hi + 1] - offsets[lo]
        buf = data[offsets[lo]:offsets[hi]]
        size = np.diff(first).astype(float)
        some = np.maximum(size, 1)
        counts = np.stack([np.bincount(buf[a:b], minlength=256) for a, b in zip(first[:-1], first[1:])])
        columns = [*((counts @ member) / some[:, None]).T]
        words = hash_words(data, offsets[lo:hi + 1])
        n = np.diff(words.first).astype(float)
        any_word = np.maximum(n, 1)
        length = (words.end - words.start).astype(float)
        mean = _per_row(length, words.first) / any_word
        spread = np.sqrt(np.maximum(_per_row(length ** 2, words.first) / any_word - mean ** 2, 0))
        distinct, entropy = _distinct(words.hash, words.first)
        five, five_first = shingles(words, 5)
        lines = hash_words(data, offsets[lo:hi + 1], ~line_feed)
        n_lines = np.maximum(np.diff(lines.first), 1)
        inner = letters[buf[words.end - 1]] if len(words.end) else np.zeros(0)
        columns += [np.log1p(size), np.log1p(n), mean, spread, _per_row(length > 12, words.first) / any_word,
                    distinct / any_word, entropy, _distinct(five, five_first)[0] / np.maximum(np.diff(five_first), 1),
                    n / n_lines, _distinct(lines.hash, lines.first)[0] / n_lines,
                    _per_row(inner, words.first) / any_word]
        blocks.append(np.column_stack(columns))
    return np.concatenate(blocks) if blocks else np.zeros((0, len(STATISTICS)))


@dataclass
class Trees:
    """All trees in flat arrays: node i tests ``x[feature[i]] <= threshold[i]``
    and goes to ``left[i]`` or ``left[i] + 1``; a leaf leads to itself. ``root``
    has the first node of each tree."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    root: np.ndarray
    depth: int
    base: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for node in self.root:
            at = np.full(len(x), node)
            for _ in range(self.depth):
                leaf = self.left[at] < 0
                at = np.where(leaf, at, self.left[at] + (x[rows, self.feature[at]] > self.threshold[at]))
            total += self.value[at]
        return 1 / (1 + np.exp(-total))


def grow_trees(x: np.ndarray, y: np.ndarray, *, n_trees: int = 80, depth: int = 4, learning_rate: float = 0.1,
               bins: int = 64, min_weight: float = 5.0, ridge: float = 1.0) -> Trees:
    """Boost trees for a 0/1 label with second-order steps on the logistic loss."""
    n, width = x.shape
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.column_stack([np.searchsorted(cuts[j], x[:, j]) for j in range(width)])
    flat = binned + np.arange(width) * bins
    share = min(max(y.mean(), 1e-4), 1 - 1e-4)
    base = float(np.log(share / (1 - share)))
    margin = np.full(n, base)
    feature, threshold, left, value, root = [], [], [], [], []

    def leaf(rows: np.ndarray) -> int:
        feature.append(0), threshold.append(0.0), left.append(-1)
        value.append(float(learning_rate * gradient[rows].sum() / (weight[rows].sum() + ridge)))
        return len(left) - 1

    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, weight = y - p, p * (1 - p)
        root.append(leaf(np.arange(n)))
        level = [(root[-1], np.arange(n))]
        for _ in range(depth):
            below = []
            for node, rows in level:
                keys = flat[rows].ravel()
                g = np.bincount(keys, np.repeat(gradient[rows], width), width * bins).reshape(width, bins).cumsum(1)
                w = np.bincount(keys, np.repeat(weight[rows], width), width * bins).reshape(width, bins).cumsum(1)
                all_g, all_w = g[:, -1:], w[:, -1:]
                gain = g ** 2 / (w + ridge) + (all_g - g) ** 2 / (all_w - w + ridge) - all_g ** 2 / (all_w + ridge)
                gain[(w < min_weight) | (all_w - w < min_weight)] = 0
                j, b = np.unravel_index(int(gain.argmax()), gain.shape)
                if gain[j, b] <= 1e-6 or b >= len(cuts[j]):
                    continue
                right = binned[rows, j] > b
                feature[node], threshold[node] = int(j), float(cuts[j][b])
                left[node] = leaf(rows[~right])
                leaf(rows[right])
                below += [(left[node], rows[~right]), (left[node] + 1, rows[right])]
            level = below
        at = Trees(np.array(feature), np.array(threshold), np.array(left), np.array(value), np.array(root[-1:]), depth, 0.0)
        step = at.probability(x)
        margin += np.log(step / (1 - step))
    return Trees(np.array(feature), np.array(threshold), np.array(left), np.array(value), np.array(root), depth, base)


def fit_quality(docs: DataFrame, labels: DataFrame, *, label: str = "quality",
                max_training_docs: int = 20_000) -> Trees:
    """Learn from at most ``max_training_docs`` labelled documents outside the
    holdout. Without any, every text gets a score of one half."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = text_statistics(batch.column("text"))
            yield pa.record_batch({"label": batch.column("label"),
                                   "x": pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))})

    rows = labelled_sample(docs, labels, label, max_training_docs).mapInArrow(measure, "label int, x array<double>").toArrow()
    y = np.asarray(rows.column("label")).astype(float)
    if not len(y):
        return Trees(np.zeros(1, int), np.zeros(1), np.full(1, -1), np.zeros(1), np.zeros(1, int), 0, 0.0)
    x = np.asarray(rows.column("x").combine_chunks().flatten()).reshape(len(y), -1)
    order = np.lexsort(x.T)  # the same trees however the rows arrive
    return grow_trees(x[order], y[order])


def score_quality(docs: DataFrame, model: Trees, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is of good
    quality, for each row of ``docs``. NULL counts as an empty text."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"doc_id": batch.column("doc_id"),
                                   "score": model.probability(text_statistics(batch.column("text")))})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document of the corpus is of good quality."""
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
