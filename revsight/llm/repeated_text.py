"""Removal of text that repeats an earlier part of the corpus, byte by byte.

A byte goes if some string of ``size`` bytes over it also starts earlier: in a
document with a smaller id, or before it in the same one. This is the question
whether the longest previous factor (LPF) at a position reaches ``size``, and
it is answered from the suffix order: the nearest smaller positions there show
the earlier matches.

One suffix array of a whole corpus doesn't fit anywhere, so suffixes are dealt
out by content. Each window of ``size`` bytes has an anchor, its k-gram with the
smallest hash; equal windows have equal anchors. Neighbouring windows with the
same anchor form a stretch. First only hashes of stretches are compared: a
stretch whose anchor is unique has no copy, and one that repeats an earlier
stretch as a whole is a copy throughout. What is left, mostly the edges of
copied passages, is compared in suffix order, each anchor by itself.

A passage may stand in a large part of all documents, and then its anchors do,
too. No step gathers such an anchor in one task: whole stretches are compared by
an aggregation, which combines on each partition first, and a join that adaptive
execution can split. Edges of an anchor with more than ``CROWD`` different
stretches are compared the same way, window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, staged
from revsight.llm.wordhash import byte_sums, mix, row_blocks, run_hashes, text_buffers

GRAM = 16
#: Bytes of stretches whose suffixes are ordered at once.
CHUNK = 1 << 20
#: Different stretches of one anchor whose suffixes are ordered in one task.
CROWD = 5_000


def stretches(buf: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, row, start in the row and number of windows of
    each stretch of the texts ``buf[first[i]:first[i+1]]``."""
    starts = len(buf) - size + 1
    if starts <= 0:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    sums = byte_sums(buf)
    at = np.arange(len(buf) - GRAM + 1)
    grams = run_hashes(sums, at, at + GRAM)
    # The position in the lower half makes the first of equal hashes the smallest.
    least = grams & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    span, width = size - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:starts], least[span - width:span - width + starts])
    anchor = (least[:starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[:starts]
    inside = first[row + 1] - np.arange(starts) >= size
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(new)
    n = np.add.reduceat(inside, begin).astype(np.int64) if len(begin) else np.zeros(0, np.int64)
    content = mix(run_hashes(sums, begin, begin + n + size - 1) + (anchor[begin] - begin).astype(np.uint64))
    return grams[anchor[begin]], content, row[begin], begin - first[row[begin]], n


def has_earlier_match(buf: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For each of the ascending ``starts`` whether the longest previous factor
    there reaches ``size`` bytes; previous means at a smaller one of ``starts``."""
    if not len(starts):
        return np.zeros(0, bool)
    rank, known = buf.astype(np.uint64), 1
    while known < 8:  # eight bytes make one number in suffix order
        rank = rank[:-known] << np.uint64(8 * known) | rank[known:]
        known *= 2
    while 2 * known <= size:  # prefix doubling
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        rank = rank[:-known] << np.uint64(32) | rank[known:]
        known *= 2
    rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    key = rank[starts] << np.uint64(32) | rank[starts + size - known]
    order = np.argsort(key, kind="stable")  # equal suffixes by position: the one before is the nearest smaller position
    match = np.zeros(len(starts), bool)
    match[order[1:]] = key[order[1:]] == key[order[:-1]]
    return match


def binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without NULLs and its n + 1 row offsets."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8), offsets


def windows_of(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and start in the row of each window of ``size`` bytes."""
    windows = np.maximum(np.diff(offsets) - size + 1, 0)
    row = np.repeat(np.arange(len(windows)), windows)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)


def content_groups(parts: DataFrame) -> DataFrame:
    """``first`` and ``last`` place of each ``anchor, content``. Like all tables
    that are joined to stretches here, it is staged: a join can only split a
    frequent key if both of its sides are shuffled for it."""
    place = F.struct("doc_id", "start", "n")
    return staged(parts.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.max(place).alias("last")), "contents")


def later_copies(parts: DataFrame, groups: DataFrame) -> DataFrame:
    """The spans of ``parts`` whose content also stands at an earlier place. A
    place that is there twice (a repeated document) is no copy of itself."""
    repeated = groups.where("first < last").drop("last")
    return (parts.join(repeated, ["anchor", "content"])
            .where(F.struct("doc_id", "start", "n") > F.col("first")).select("doc_id", "start", "n"))


def find_repeats(docs: DataFrame, size: int, crowd: int = CROWD) -> DataFrame:
    """Spans ``doc_id, start, n``: ``n`` consecutive windows of ``size`` bytes
    from byte ``start`` on that all start earlier, too. ``docs`` has columns
    ``doc_id`` and ``text``."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            ids = batch.column("doc_id")
            for lo, hi in row_blocks(offsets):
                anchor, content, row, start, n = stretches(data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo], size)
                yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                                       ids.take(pa.array(row + lo)), pa.array(start), pa.array(n)],
                                      ["anchor", "content", "doc_id", "start", "n"])

    found = docs.mapInArrow(hashes, f"anchor long, content long, doc_id {kind}, start long, n long")
    shared = staged(found.groupBy("anchor").count().where("count > 1").select("anchor"), "anchors")
    found = staged(found.join(shared, "anchor", "left_semi"), "stretches")

    groups = content_groups(found)
    several = staged(groups.groupBy("anchor").count().where("count > 1")
                     .select("anchor", (F.col("count") > crowd).alias("crowded")), "open-anchors")
    open_stretches = (groups.join(several, "anchor")
                      .groupBy("first.doc_id").agg(F.collect_list(F.struct("anchor", "first.start", "first.n", "crowded")).alias("parts")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            parts = batch.column("parts")
            row = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(parts.offsets)))
            parts = parts.flatten()
            anchor, start, n, crowded = (parts.field(k) for k in range(4))
            begin = offsets[row] + np.asarray(start)
            end = np.minimum(begin + np.asarray(n) + size - 1, offsets[row + 1])
            for lo in range(0, len(row), 10_000):
                part = slice(lo, lo + 10_000)
                content = [data[a:b].tobytes() for a, b in zip(begin[part], end[part])]
                yield pa.record_batch([anchor[part], batch.column("doc_id").take(pa.array(row[part])), start[part],
                                       crowded[part], pa.array(content, pa.binary())],
                                      ["anchor", "doc_id", "start", "crowded", "bytes"])

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buf, offsets = binary_buffers(batch.column("bytes"))
            for lo, hi in row_blocks(offsets):
                first = offsets[lo:hi + 1] - offsets[lo]
                row, at = windows_of(first, size)
                begin = first[row] + at
                content = run_hashes(byte_sums(buf[offsets[lo]:offsets[hi]]), begin, begin + size)
                rows = pa.array(row + lo)
                yield pa.record_batch([batch.column("anchor").take(rows), pa.array(content.view(np.int64)), batch.column("doc_id").take(rows),
                                       pa.array(np.asarray(batch.column("start"))[row + lo] + at), pa.array(np.ones(len(row), np.int64))],
                                      ["anchor", "content", "doc_id", "start", "n"])

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by anchor and place. Suffixes are ordered for about a chunk at
        a time, but always for all stretches of an anchor together."""
        waiting: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            anchor = np.asarray(batch.column("anchor"))
            last = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if last and held + batch.nbytes > CHUNK:
                yield matches(waiting + [batch.slice(0, last)])
                waiting, held, batch = [], 0, batch.slice(last)
            waiting.append(batch)
            held += batch.nbytes
        if waiting:
            yield matches(waiting)

    def matches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(batches)
        # A document that is there twice has each stretch twice, one after the other.
        same = [pc.equal(rows.column(c).slice(1), rows.column(c).slice(0, len(rows) - 1)) for c in ("anchor", "doc_id", "start")]
        again = np.asarray(pc.and_(pc.and_(same[0], same[1]), same[2]))
        rows = rows.filter(pa.array(np.append(True, ~again.astype(bool)))).combine_chunks()
        buf, offsets = binary_buffers(rows.column("bytes").combine_chunks())
        first = offsets - offsets[0]
        buf = buf[offsets[0]:offsets[-1]]
        row, at = windows_of(first, size)
        hit = np.flatnonzero(has_earlier_match(buf, first[row] + at, size))
        # Neighbouring windows of a stretch make one span.
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(hit) != 1) | (row[hit[1:]] != row[hit[:-1]])
        begin = np.flatnonzero(new)
        start = np.asarray(rows.column("start"))[row[hit[begin]]] + at[hit[begin]]
        ids = rows.column("doc_id").combine_chunks().take(pa.array(row[hit[begin]]))
        return pa.record_batch([ids, pa.array(start), pa.array(np.diff(np.append(begin, len(hit))))], ["doc_id", "start", "n"])

    edges = staged(docs.join(open_stretches, "doc_id").mapInArrow(
        cut, f"anchor long, doc_id {kind}, start long, crowded boolean, bytes binary"), "edges")
    ordered = (edges.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
               .mapInArrow(order, f"doc_id {kind}, start long, n long"))
    crowded = edges.where("crowded").mapInArrow(single_windows, f"anchor long, content long, doc_id {kind}, start long, n long")
    return later_copies(found, groups).unionAll(ordered).unionAll(later_copies(crowded, content_groups(crowded)))


def remove_repeats(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", size: int = 100,
                   crowd: int = CROWD) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for each row of
    ``docs``: the size of its UTF-8 text, how many bytes in how many runs
    repeat earlier text, and the hash and bytes of the rest.

    Repeats are judged on the input, not on what is left. NULL is an empty
    text. Ids order the corpus and must differ between different texts; a row
    that is there twice is one document, and one without an id is left whole.
    ``crowd`` sets how the work is dealt out and never changes the result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    spans = (find_repeats(rows.where("doc_id is not null and text is not null"), size, crowd)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("spans")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            out = []
            for r, spans in enumerate(batch.column("spans")):
                text = data[offsets[r]:offsets[r + 1]]
                cover = np.zeros(len(text) + 1, np.int32)
                if spans.is_valid:
                    start, n = (np.asarray(spans.values.field(k)) for k in range(2))
                    np.add.at(cover, start, 1)
                    np.add.at(cover, np.minimum(start + n + size - 1, len(text)), -1)
                gone = np.cumsum(cover)[:-1] > 0
                kept = text[~gone].tobytes()
                runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                out.append((len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(spans, "doc_id", "left").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document of the corpus repeats earlier text, and the hash of the rest."""
    return remove_repeats(corpus_table(spark, root, "documents")).drop("kept")
