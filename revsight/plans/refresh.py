"""Keeping the dump current between exports: the newest version of every review.

The merged table has one row for each review. Its text and author come from the newest feed row, or
from the dump where the feed never had the review; votes come from the dump, since feed rows have
none. A version counts as newer by its arrival time, then by its sequence number, so batches may
come in any order, or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions import leading_date
from revsight.session import scratch_path
from revsight.sources import ReviewTables
from revsight.streaming.feed import latest_versions

CONTENT = ("user_id", "business_id", "stars", "text", "date")
VOTES = ("useful", "funny", "cool")
COLUMNS = ("review_id", "user_id", "business_id", "stars", *VOTES, "text", "date", "received_at", "seq")


def newest_dump_rows(reviews: DataFrame) -> DataFrame:
    """One row per ``review_id``: that with the latest day written, ties going to the greater date text, votes
    and further columns. NULL is lowest and NaN highest, so the choice never depends on the order of rows."""
    order = F.struct(leading_date("date").alias("day"), *(F.col(c) for c in ("date", *VOTES, "stars", "text", "user_id", "business_id")))
    return reviews.groupBy("review_id").agg(F.max(order).alias("newest")).select("review_id", "newest.*").drop("day")


def merged_from_dump(reviews: DataFrame) -> DataFrame:
    """The merged table before any feed row has come."""
    return (newest_dump_rows(reviews).withColumns({"received_at": F.lit(None).cast("timestamp"), "seq": F.lit(None).cast("long")})
            .select(*COLUMNS))


def merge_feed(merged: DataFrame, batch: DataFrame) -> DataFrame:
    """``merged`` with the newest versions of a batch of feed rows."""
    new = latest_versions(batch.select("review_id", *CONTENT, "received_at", "seq"), count_versions=False)
    old, both = merged.alias("old"), F.struct("new.received_at", "new.seq")
    joined = old.join(new.alias("new"), F.col("old.review_id") == F.col("new.review_id"), "full")
    newer = F.col("new.review_id").isNotNull() & (
        F.col("old.received_at").isNull() | (both > F.struct("old.received_at", "old.seq")))
    chosen = {c: F.when(newer, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in (*CONTENT, "received_at", "seq")}
    return joined.select(F.coalesce("old.review_id", "new.review_id").alias("review_id"),
                         *(chosen.get(c, F.col(f"old.{c}")) for c in COLUMNS[1:]))


def refresh(spark: SparkSession, path: str, batch: DataFrame, to: str) -> DataFrame:
    """Merge a batch into the table stored at ``path`` and store the result at ``to``."""
    merge_feed(spark.read.parquet(path), batch).write.parquet(to)
    return spark.read.parquet(to)


def refreshed_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Store the dump as a merged table, then merge the feed into it in two batches."""
    t, base = ReviewTables(spark, root), scratch_path(spark, "merged-reviews")
    merged_from_dump(t.reviews()).write.parquet(f"{base}/0")
    feed, later = t.review_feed(), F.pmod(F.xxhash64("seq"), F.lit(2)) == 1
    refresh(spark, f"{base}/0", feed.where(later), f"{base}/1")
    return refresh(spark, f"{base}/1", feed.where(~later), f"{base}/2")
