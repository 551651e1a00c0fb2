"""Near copies of documents: MinHash bands, sequential Bayesian tests, exact checks.

A document is the set of its four-word shingles. Its signature holds the
smallest shingle under each of many random orders, and documents that agree in
a whole band of their signatures meet. Two documents that meet are compared
batch by batch of their signatures: after each batch the posterior distribution
of their similarity is known, and once it is too unlikely to reach the threshold
the pair is dropped. Pairs that survive all batches are verified on their full sets.

Only connected groups are wanted, so a pair whose members are connected already
needn't be looked at. That keeps a large group of near copies from costing the
square of its size: all documents of a band meet around a pivot, one of them, and
most are linked to it at once. Where more documents meet around a pivot than a
task should hold, they are dealt into blocks that all have the pivot; afterwards only
those that its group doesn't contain yet are compared across blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.similarity_join import linked_groups, possible_rows
from revsight.llm.tables import corpus_table, staged
from revsight.llm.wordhash import hash_words, mix, row_blocks, shingles, text_buffers

#: Orders in a band: enough to keep unrelated documents apart.
BAND = 3
#: Orders that are compared between two looks at the posterior.
BATCH = 12

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a column with the sorted shingles of each row, without repeats,
    and their row offsets. A-Z count as a-z."""
    data, offsets = text_buffers(texts)
    for lo, hi in row_blocks(offsets):
        lowered = _LOWER[data[offsets[lo]:offsets[hi]]]
        values, first = shingles(hash_words(lowered, offsets[lo:hi + 1] - offsets[lo]), size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            values[a:b].sort()
        new = np.ones(len(values), bool)
        new[1:] = values[1:] != values[:-1]
        new[first[:-1][first[:-1] < len(values)]] = True
        yield lo, hi, values[new], np.concatenate([[0], np.cumsum(new)])[first]


def set_keys(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 16-byte key of each set: equal sets have equal keys, empty ones only zeros."""
    keys = np.zeros((len(first) - 1, 2), np.uint64)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        spread = mix(values + np.uint64(1))
        keys[full, 0] = np.add.reduceat(spread, first[full])
        keys[full, 1] = np.add.reduceat(mix(spread ^ np.uint64(0x5851F42D4C957F2D)), first[full])
    return keys


def as_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]).cast(pa.binary())


def bands_needed(threshold: float, loss: float) -> int:
    """How many bands let a pair at the threshold meet, but for a chance of ``loss``."""
    return math.ceil(math.log(loss) / math.log(1 - threshold ** BAND))


def least_agreements(orders: int, threshold: float, miss: float) -> list[tuple[int, int, int]]:
    """Per batch of a signature its first and last + 1 order, and in how many orders so
    far two sets must agree at least. With fewer, the posterior probability that they
    reach the threshold, starting from a uniform prior, is below ``miss``."""
    steps = []
    for seen in [*range(BATCH, orders, BATCH), orders]:
        # The tail of a beta distribution with whole parameters is a binomial sum.
        tail, agreed = 0.0, -1
        while tail < miss:
            agreed += 1
            tail += math.comb(seen + 1, agreed) * threshold ** agreed * (1 - threshold) ** (seen + 1 - agreed)
        steps.append((steps[-1][1] if steps else 0, seen, agreed))
    return steps


def spanning_links(groups: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], share: Fraction,
                   steps: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Links that connect all ``sets`` that are connected by pairs with a similarity of at
    least ``share``. Sets of one group count as connected."""
    group, size, links = groups.copy(), np.array([len(s) for s in sets]), []
    for i in range(len(sets) - 1):
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        small, large = np.minimum(size[others], size[i]), np.maximum(size[others], size[i])
        others = others[small * share.denominator >= large * share.numerator]
        agreed = np.zeros(len(others), np.int64)
        for low, high, least in steps:
            agreed += (signatures[others, low:high] == signatures[i, low:high]).sum(1)
            likely = agreed >= least
            others, agreed = others[likely], agreed[likely]
        for j in others[np.argsort(-agreed, kind="stable")].tolist():
            if group[j] == group[i]:
                continue
            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if common * share.denominator >= (int(size[i] + size[j]) - common) * share.numerator:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def near_copies(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                threshold: float = 0.8, loss: float = 1e-6, miss: float = 1e-6, block_size: int = 512) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``; ``component_id`` is the smallest id that can be reached over links,
    the document's own included. A pair at the threshold never meets with a chance of
    ``loss``, and a batch of its signature drops it if the posterior probability of a link is below ``miss``.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with fewer words than a shingle
    is one shingle; a text without words (NULL, empty) is alone. Ids are whole numbers. Repeated rows are
    copies of each other; rows with equal ids and different texts are compared like
    different documents, and rows with a NULL id are linked with nothing and have no component."""
    bands = bands_needed(threshold, loss)
    orders = np.random.RandomState(23).randint(1, 1 << 62, bands * BAND).astype(np.uint64) | np.uint64(1)
    weights = np.random.RandomState(29).randint(1, 1 << 62, BAND).astype(np.uint64) | np.uint64(1)
    steps, share = least_agreements(len(orders), threshold, miss), Fraction(str(threshold))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, values, first in shingle_sets(batch.column("text"), shingle_words):
                least = np.zeros((hi - lo, len(orders)), np.uint64)
                full = np.flatnonzero(np.diff(first))
                if len(full):
                    spread = mix(values + np.uint64(1))
                    for k, order in enumerate(orders):
                        least[full, k] = np.minimum.reduceat(spread * order, first[full])
                met = (mix(least).reshape(hi - lo, bands, BAND) * weights).sum(2) + np.arange(bands, dtype=np.uint64)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(lo, hi - lo), "content": as_binary(set_keys(values, first)),
                    "n_shingles": np.diff(first), "signature": as_binary(mix(least).astype(np.uint16)),
                    "bands": pa.FixedSizeListArray.from_arrays(mix(met).view(np.int64).ravel(), bands).cast(pa.list_(pa.int64()))})

    sketched = staged(rows.mapInArrow(
        sketch, "doc_id long, content binary, n_shingles long, signature binary, bands array<long>"), "signatures")
    distinct = staged(sketched.where("n_shingles > 0 and doc_id is not null").groupBy("content").agg(
        F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "signatures")

    # All documents of a band meet around its pivot.
    members = distinct.select("content", F.explode("bands").alias("band"))
    pivots = staged(members.groupBy("band").agg(F.min("content").alias("pivot"), F.max("content").alias("last"))
                    .where("pivot < last").select("band", "pivot"), "bands")
    members = staged(members.join(pivots, "band"), "bands")
    around = staged(members.where("content <> pivot").select("content", "pivot").distinct(), "bands")
    sizes = staged(around.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("blocks")), "bands")
    block = F.pmod(F.xxhash64("content"), F.col("blocks"))
    cells = around.join(sizes, "pivot").select("content", F.xxhash64("pivot", block).alias("cell")).unionAll(
        sizes.select("pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
        .select(F.col("pivot").alias("content"), F.xxhash64("pivot", "block").alias("cell")))

    def compare(cells: DataFrame) -> DataFrame:
        """Spanning links within each cell; ``cells`` has content, cell and group."""
        wanted = staged(cells.join(distinct.drop("bands"), "content"), "cells")
        texts = possible_rows(rows, wanted.select(F.col("doc_id").alias("id"))).join(wanted, "doc_id")
        return staged(texts.select("cell", "content", "group", "signature", "text").repartition("cell")
                      .sortWithinPartitions("cell").mapInArrow(link, "a binary, b binary"), "links")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, {}
        for batch in batches:
            found = []
            at, contents, groups, signatures = (batch.column(c).to_pylist() for c in ("cell", "content", "group", "signature"))
            for lo, hi, values, first in shingle_sets(batch.column("text"), shingle_words):
                keys = set_keys(values, first)
                for r in range(lo, hi):
                    if at[r] != cell:
                        found += cell_links(held)
                        cell, held = at[r], {}
                    if keys[r - lo].tobytes() == contents[r]:  # else another text with this id
                        held[contents[r]] = (groups[r], signatures[r], values[first[r - lo]:first[r - lo + 1]].copy())
            yield link_rows(found)
        yield link_rows(cell_links(held))

    def cell_links(held: dict) -> list[tuple[bytes, bytes]]:
        if len(held) < 2:
            return []
        contents = sorted(held)
        groups, signatures, sets = zip(*(held[c] for c in contents))
        number = {g: k for k, g in enumerate(dict.fromkeys(groups))}
        matrix = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(sets), -1)
        return [(contents[i], contents[j]) for i, j in
                spanning_links(np.array([number[g] for g in groups]), matrix, list(sets), share, steps)]

    links = compare(cells.withColumn("group", F.col("content")))
    groups = linked_groups(links)

    crowded = staged(sizes.where("blocks > 1").select("pivot"), "bands")
    if not crowded.isEmpty():
        # What isn't in the largest group of a band by now meets everything in it.
        met = staged(members.join(crowded, "pivot").join(groups.withColumnRenamed("id", "content"), "content", "left")
                     .select("band", "content", F.coalesce("root", "content").alias("group")), "bands")
        parts = met.groupBy("band", "group").count()
        split = staged(parts.groupBy("band").agg(F.max(F.struct("count", "group")).alias("most"), F.sum("count").alias("all"))
                       .where(F.col("all") > F.col("most.count"))
                       .select("band", F.col("most.group").alias("main"), F.ceil(F.col("most.count") / block_size).alias("mains"),
                               F.ceil((F.col("all") - F.col("most.count")) / block_size).alias("others")), "bands")
        spot = F.xxhash64("content")
        own = F.when(F.col("group") == F.col("main"), F.col("others") + F.pmod(spot, "mains")).otherwise(F.pmod(spot, "others"))
        last = F.when(F.col("group") == F.col("main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1
        across = (met.join(split, "band")
                  .select("content", "group", "band", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("other"))
                  .select("content", "group", F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))
        groups = linked_groups(links.unionAll(compare(across)))

    smallest = (groups.join(distinct.select(F.col("content").alias("id"), "doc_id"), "id")
                .groupBy("root").agg(F.min("doc_id").alias("component_id")))
    classes = staged(distinct.select("content", "doc_id").join(groups.withColumnRenamed("id", "content"), "content", "left")
                     .join(smallest, "root", "left").select("content", F.coalesce("component_id", "doc_id").alias("component_id")), "components")
    return (sketched.select("doc_id", "n_shingles", "content").join(classes, "content", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def link_rows(links: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([pair[k] for pair in links], pa.binary()) for k in (0, 1)], ["a", "b"])


def documents_with_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy component of each document of the corpus, and whether it is the one to keep."""
    found = near_copies(corpus_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
