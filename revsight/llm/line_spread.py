"""Removal of boilerplate lines that many sites share.

A line that stands on many distinct sites (cookie notices, licence lines,
menus) carries no text of its own. The number of sites per line is estimated
with HyperLogLog sketches, one per line hash, which Spark builds on each
partition and merges by aggregation. Only lines whose estimate lies near the
threshold get an exact distinct count. The document with the smallest id keeps
the line, so that no content leaves the corpus altogether.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, fresh_name, staged

SKETCH_BITS = 12
#: Estimates this far from the threshold, as a share of it, are over six standard errors away.
NEAR = 0.15


def drop_shared_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      site_col: str = "source", min_sites: int = 10,
                      removed_col: str = "lines_removed") -> DataFrame:
    """``docs`` with every line that at least ``min_sites`` distinct sites
    have removed from all documents but the first that has it, and the number
    of removed lines in ``removed_col`` (replaced if ``docs`` has it).

    Lines are split at line feeds and compared exactly as written, by 64-bit
    hash; lines without a word are never removed. No row is dropped: a text
    that loses all its lines becomes empty. NULL and empty texts stay as they
    are. A NULL site counts as one site. Rows with equal ids are one document;
    a row whose id is NULL keeps its text.
    """
    docs = docs.drop(removed_col)
    lines = F.split(F.col(text_col), "\n", -1)
    hashes = F.array_distinct(F.transform(F.filter(lines, lambda x: x.rlike(r"[^ \t-\r]")), lambda x: F.xxhash64(x)))
    # Three steps need the hashes: the texts are read and split for them once.
    hashed = staged(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("\0")).alias("site"),
        hashes.alias("lines")), "line-hashes")
    found = hashed.select("id", "site", F.explode("lines").alias("line"))

    spread = (found.groupBy("line")
              .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sketch"), F.min("id").alias("first_id"))
              .select("line", "first_id", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites * (1 - NEAR)))
    spread = staged(spread, "line-spread")
    near = spread.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line", "first_id")
    exact = (found.join(near, "line").groupBy("line", "first_id")
             .agg(F.countDistinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    shared = spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line", "first_id").unionByName(
        exact.select("line", "first_id"))

    key, gone = fresh_name(docs, "shared_in"), fresh_name(docs, "shared_lines")
    by_doc = (found.join(shared, "line").where(F.col("id") != F.col("first_id"))
              .groupBy(F.col("id").alias(key)).agg(F.collect_set("line").alias(gone)))
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col(gone), F.xxhash64(x)) | ~x.rlike(r"[^ \t-\r]"))
    joined = docs.join(by_doc, F.col(id_col) == F.col(key), "left")
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    removed = F.when(F.col(gone).isNull(), F.lit(0)).otherwise(F.size(lines) - F.size(kept)).cast("long")
    return joined.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns],
                         removed.alias(removed_col))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """The corpus without the lines that many of its sites share."""
    return drop_shared_lines(corpus_table(spark, root, "documents"))
