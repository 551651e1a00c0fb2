"""Near-duplicate documents by a chosen-path Jaccard join over word shingles.

A document is the set of its five-word shingles. Sets that share a randomly
chosen shingle (the smallest under a random order) meet in a bucket. Buckets
with too many sets are split again on further chosen shingles, until they are
small or their members are alike throughout; there all pairs are compared
exactly. All choices are repeated, each time under other random orders, until
the chance of missing a pair at the threshold is below the stated loss, even if
its buckets are split every time. Sets that share too few of their
smallest shingles with any others take no part.

Documents with equal sets are joined as one. A bucket that stays large is
compared in pairs of blocks, so no task holds more than two blocks, and only
counts and spanning links leave a task, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, staged
from revsight.llm.wordhash import hash_words, mix, row_blocks, shingles, text_buffers

#: Further shingles on which a large bucket is split, and how often.
BRANCHES, LEVELS = 3, 3
#: Columns of the matrices that count common elements.
WIDTH = 4096


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a column with the sorted 32-bit shingles of each row, without repeats, and their row offsets."""
    data, offsets = text_buffers(texts)
    for lo, hi in row_blocks(offsets):
        hashes, first = shingles(hash_words(data, offsets[lo:hi + 1]), size)
        rows = np.repeat(np.arange(hi - lo, dtype=np.uint64), np.diff(first))
        key = np.sort(rows << np.uint64(32) | hashes >> np.uint64(32))
        key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
        yield lo, hi, key.astype(np.uint32), np.searchsorted(key >> np.uint64(32), np.arange(hi - lo + 1))


def common_elements(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets have in common, as a matrix."""
    counts = np.zeros((len(sets), len(sets)), np.float32)
    values = np.concatenate(sets)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    unique, column, times = np.unique(values, return_inverse=True, return_counts=True)
    column = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[column]
    rows, column = rows[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, WIDTH):
        a, b = np.searchsorted(column, (lo, lo + WIDTH))
        member = np.zeros((len(sets), min(WIDTH, int(column[-1]) + 1 - lo)), np.float32)
        member[rows[a:b], column[a:b] - lo] = 1
        counts += member @ member.T
    return counts


def compare(path: int, blocks: np.ndarray | None, sets: list[np.ndarray], paths: list[np.ndarray],
            threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each set of a bucket, and the first set of its linked group.

    ``paths`` has all buckets of each set: a pair that meets in several ones is
    counted in the first. With ``blocks``, pairs within one block are left out."""
    size = np.array([len(s) for s in sets], np.float32)
    common = common_elements(sets)
    alike = common >= threshold * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(alike, False)
    if blocks is not None:
        alike &= blocks[:, None] != blocks[None, :]
    counted = alike
    earlier = [p[p < path] for p in paths]
    if alike.any() and sum(map(len, earlier)):
        counted = alike & (common_elements(earlier) == 0)
    group = np.arange(len(sets))
    while alike.any():
        lower = np.minimum(group, np.where(alike, group[None, :], len(sets)).min(1))
        if (lower == group).all():
            break
        group = lower
    return counted.sum(1), group


def linked_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that can be reached, for the ends of
    ``links`` (columns ``a`` and ``b``). Each round merges every group with its
    smallest neighbour, so few rounds are needed."""
    labels = staged(links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
                    .withColumn("root", F.col("id")), "groups")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = staged(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("old"), F.least("a", "b").alias("new")), "groups")
        labels = staged(labels.join(parents, F.col("root") == F.col("old"), "left")
                        .select("id", F.coalesce("new", "root").alias("root")), "groups")
        links = staged(links.join(parents.toDF("a", "a2"), "a").join(parents.toDF("b", "b2"), "b")
                       .where("a2 <> b2").select(F.greatest("a2", "b2").alias("a"), F.least("a2", "b2").alias("b"))
                       .distinct(), "groups")
    return labels


def runs_needed(threshold: float, loss: float) -> int:
    """How many runs miss a pair at the threshold with a chance below ``loss``. A
    run keeps it if the first choice agrees and, at each of up to ``LEVELS``
    splits, one of the ``BRANCHES`` further choices does."""
    kept = threshold * (1 - (1 - threshold) ** BRANCHES) ** LEVELS
    return max(2, math.ceil(math.log(loss) / math.log(1 - kept)))


def least_agreement(orders: int, threshold: float, loss: float) -> int:
    """In how many of ``orders`` random orders two sets at the threshold have the
    same smallest element at least, but for a chance below ``loss``."""
    missed, needed = 0.0, 0
    while needed < orders:
        missed += math.comb(orders, needed) * threshold ** needed * (1 - threshold) ** (orders - needed)
        if missed > loss:
            break
        needed += 1
    return needed


def with_partners(sets: DataFrame, needed: int) -> DataFrame:
    """Ids of the ``sets`` (``id`` and ``least``) of which ``needed`` smallest
    elements are also those of others. The rest has no partner to be compared with."""
    values = sets.select("id", F.posexplode("least").alias("place", "value")).select(
        "id", F.xxhash64("place", "value").alias("key"))
    common = values.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    return (values.join(common, "key", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("shared"))
            .where(F.col("shared") >= needed).select("id"))


def possible_rows(rows: DataFrame, ids: DataFrame, bits: int = 1 << 26) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` isn't in ``ids``, so that
    their texts needn't be shuffled. The ids are marked in a bitmap by hash: it
    takes ``bits`` / 8 bytes at most, however many ids there are."""
    def place(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(bits)) + 1

    marks = ids.select(place("id").alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    bit = F.bitmap_bit_position(place("doc_id"))
    octet = F.conv(F.hex(F.substring("marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), (F.bitmap_bucket_number(place("doc_id")) == F.col("part"))
                     & (F.getbit(octet, (bit % 8).cast("int")) == 1), "left_semi")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    threshold: float = 0.8, loss: float = 1e-5, bucket_size: int = 512,
                    block_size: int = 1024) -> DataFrame:
    """``doc_id, class_id, n_links`` for each row of ``docs``.

    ``class_id`` is the smallest id of the documents linked with this one,
    directly or through others; its own id if there is none. ``n_links``
    counts the different shingle sets with a Jaccard similarity of at least
    ``threshold`` to this one's; exact copies share a class without a link.

    A text of fewer words is one shingle. Texts without words (NULL, empty)
    are alone. Ids are whole numbers; rows with equal ids and different texts
    are compared like different documents, rows with a NULL id get a NULL class.
    """
    runs, further = runs_needed(threshold, loss / 2), BRANCHES * LEVELS
    # The first order of each run, then the further ones of the first run, of the second and so on.
    chosen = np.random.RandomState(11).randint(1, 1 << 62, runs * (1 + further)).astype(np.uint64) | np.uint64(1)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, n = np.zeros(batch.num_rows, np.uint64), np.zeros(batch.num_rows, np.int64)
            least = np.zeros((batch.num_rows, len(chosen)), np.uint32)
            for lo, hi, values, first in shingle_sets(batch.column("text"), shingle_words):
                n[lo:hi] = np.diff(first)
                full = np.flatnonzero(np.diff(first))
                if not len(full):
                    continue
                spread = mix(values.astype(np.uint64) + np.uint64(1))
                total[lo + full] = np.add.reduceat(spread, first[full])
                for k, order in enumerate(chosen):
                    # The smallest values begin with zeros; their low bits tell them apart.
                    least[lo + full, k] = np.minimum.reduceat(spread * order >> np.uint64(24), first[full]).astype(np.uint32)
            yield pa.record_batch([batch.column("doc_id"), pa.array(total.view(np.int64)), pa.array(n),
                                   pa.FixedSizeListArray.from_arrays(least.view(np.int32).ravel(), len(chosen)).cast(pa.list_(pa.int32()))],
                                  ["doc_id", "content", "n", "least"])

    sketched = staged(rows.mapInArrow(sketch, "doc_id long, content long, n long, least array<int>"), "sketches")
    filled = sketched.where("n > 0 and doc_id is not null")
    distinct = staged(filled.groupBy("content", "n").agg(F.min(F.struct("doc_id", "least")).alias("s"))
                      .select("content", "n", F.col("s.doc_id").alias("id"), F.col("s.least").alias("least")), "sketches")

    screened = 2 * runs
    partners = with_partners(distinct.select("id", F.slice("least", 1, screened).alias("least")),
                             least_agreement(screened, threshold, loss / 2))
    compared = staged(distinct.select("id", "least").join(partners, "id"), "sketches")

    def sizes(found: DataFrame) -> DataFrame:
        return found.groupBy("path").agg(F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("id") % (1 << 40)).alias("who"))

    # The first choice of each run, then further ones for buckets that are large and not alike.
    open_rows = compared.select("id", "least", F.posexplode(F.slice("least", 1, runs)).alias("run", "value")).select(
        "id", F.slice("least", runs + 1 + further * F.col("run"), further).alias("further"), F.xxhash64("run", "value").alias("path"))
    leaves = None
    for level in range(LEVELS + 1):
        known = staged(sizes(open_rows).where("members > 1"), "buckets")
        large = known.where(F.col("members") > bucket_size) if level < LEVELS else known.limit(0)
        if level < LEVELS and not large.isEmpty():
            split = open_rows.join(large.select("path", "members"), "path").select(
                "id", "further", "path", "members",
                F.posexplode(F.slice("further", 1 + BRANCHES * level, BRANCHES)).alias("branch", "value"))
            child = F.xxhash64("path", "branch", "value")
            shares = split.groupBy("path", "members", child.alias("child")).count()
            mixed = staged(shares.groupBy("path", "members").agg(F.max("count").alias("most"))
                           .where(F.col("most") < 0.5 * F.col("members")).select("path"), "buckets")
            done = known.join(mixed, "path", "left_anti")
            following = split.join(mixed, "path").select("id", "further", child.alias("path"))
        else:
            done, following = known, None
        found = open_rows.select("id", "path").join(done, "path")
        leaves = found if leaves is None else leaves.unionByName(found)
        if following is None:
            break
        open_rows = staged(following, "buckets")

    # Buckets of the same members are compared once.
    leaves = staged(leaves, "buckets")
    once = leaves.groupBy("members", "who").agg(F.min("path").alias("path"))
    cells = (leaves.join(once.select("path"), "path", "left_semi")
             .groupBy("id").agg(F.collect_list(F.struct("path", "members")).alias("buckets")))

    # Each set goes to every pair of blocks of its buckets that has its own block.
    wanted = staged(distinct.select("id", "content", "n").join(cells, "id"), "buckets")
    texts = possible_rows(rows, wanted).join(wanted.select(F.col("id").alias("doc_id"), "n", "content", "buckets"), "doc_id")
    cell_type = "path long, low int, high int, block int, id long, shingles binary, paths array<long>"

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, buckets = batch.column("doc_id").to_pylist(), batch.column("buckets").to_pylist()
            content, out = batch.column("content").to_pylist(), []
            for lo, hi, values, first in shingle_sets(batch.column("text"), shingle_words):
                for r in range(lo, hi):
                    own = values[first[r - lo]:first[r - lo + 1]]
                    total = int(mix(own.astype(np.uint64) + np.uint64(1)).sum().astype(np.int64)) if len(own) else 0
                    if total != content[r]:  # another text with this id
                        continue
                    paths = sorted(b["path"] for b in buckets[r])
                    for bucket in buckets[r]:
                        n = -(-bucket["members"] // block_size)
                        mine = int(mix(np.array([ids[r]], np.int64).view(np.uint64))[0] % np.uint64(n))
                        for other in range(n):
                            out.append((bucket["path"], min(mine, other), max(mine, other), mine, ids[r], own.tobytes(), paths))
                        if len(out) >= 2000:
                            yield _cells(out)
                            out = []
            yield _cells(out)

    dealt = texts.mapInArrow(deal, cell_type)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members = None, {}
        for batch in batches:
            out = []
            for path, low, high, block, member, data, paths in zip(*(c.to_pylist() for c in batch.columns)):
                if (path, low, high) != key:
                    out += _links(key, members, threshold)
                    key, members = (path, low, high), {}
                members[member] = (block, np.frombuffer(data, np.uint32), np.array(paths))
            yield _link_rows(out)
        yield _link_rows(_links(key, members, threshold))

    joined = staged(dealt.repartition("path", "low", "high").sortWithinPartitions("path", "low", "high")
                    .mapInArrow(join, "a long, b long, n long"), "links")
    groups = linked_groups(staged(joined.where("a <> b").select("a", "b").distinct(), "links"))
    n_links = joined.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    classes = (distinct.select("content", "n", "id").join(n_links, "id", "left").join(groups, "id", "left")
               .select("content", "n", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return (sketched.select("doc_id", "content", "n").join(classes, ["content", "n"], "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("class_id", "doc_id")).alias("class_id"),
                    F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links")))


def _cells(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()))
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                           ["path", "low", "high", "block", "id", "shingles", "paths"])


def _links(key: tuple | None, members: dict, threshold: float) -> list[tuple[int, int, int]]:
    """Each linked member of a bucket with the first member of its group and its number of links."""
    if key is None or len(members) < 2:
        return []
    ids = sorted(members)
    counted, group = compare(key[0], np.array([members[i][0] for i in ids]) if key[1] != key[2] else None,
                             [members[i][1] for i in ids], [members[i][2] for i in ids], threshold)
    return [(i, ids[g], int(c)) for i, g, c in zip(ids, group, counted) if c or ids[g] != i]


def _link_rows(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 3
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of each document of the corpus."""
    return near_duplicates(corpus_table(spark, root, "documents"))
