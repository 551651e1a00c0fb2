"""Reports on the raw dump and feed that settle how later jobs treat them:
repeated reviews, hot authors, late arrivals and the age of votes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions import leading_date, usefulness
from revsight.functions.labels import CLASS_NAMES
from revsight.sources import ReviewTables

QUANTILES = (0.0, 0.5, 0.9, 0.95, 0.99, 0.999, 1.0)


def duplicate_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that the dump has more than once, with the range of their votes
    and how many classes they would be labelled with."""
    reviews = ReviewTables(spark, root).reviews()
    # Equal rows are counted first, so that what is left per review are its different versions.
    versions = reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("times"))
    newest = F.struct(leading_date("date"), F.col("date"), F.col("useful"))
    return (versions.groupBy("review_id").agg(
        F.sum("times").alias("rows"), F.count(F.lit(1)).alias("versions"),
        (F.sum("times") - F.count(F.lit(1))).alias("repeats"),
        F.min("useful").alias("min_useful"), F.max("useful").alias("max_useful"),
        F.max(F.struct(newest.alias("age"), F.col("useful").alias("useful")))["useful"].alias("newest_useful"),
        F.size(F.collect_set(usefulness("useful"))).cast("long").alias("labels")).where(F.col("rows") > 1))


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, votes received and share of all reviews of each author."""
    reviews = ReviewTables(spark, root).reviews()
    total = reviews.count()
    return reviews.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("useful").alias("useful_votes"), F.sum("funny").alias("funny_votes"),
        F.sum("cool").alias("cool_votes"), (F.count(F.lit(1)) / F.lit(total)).alias("share"))


def feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Quantiles of the delay between writing and arrival of feed rows, and how
    many rows a lateness bound of that size would lose. The delays meet as one
    count for each different number of seconds."""
    written = F.when(F.col("date").rlike(r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\dZ?\z"),
                     F.concat(F.substring("date", 1, 19), F.lit("Z")).try_cast("timestamp"))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros(written)) / 1_000_000)
    rows = ReviewTables(spark, root).review_feed().select(delay.alias("delay"))
    found = rows.agg(*[F.expr(f"percentile_disc({q}) within group (order by delay)").alias(f"q{i}") for i, q in enumerate(QUANTILES)],
                     F.count("delay").alias("dated"), F.count_if(F.col("delay").isNull()).alias("undated")).first()
    bounds = [None if found[f"q{i}"] is None else int(found[f"q{i}"]) for i in range(len(QUANTILES))]
    later = [F.count_if(F.col("delay") > F.lit(b)) for b in bounds]
    return rows.agg(F.array(*[
        F.struct(F.lit(q).alias("quantile"), F.lit(b).cast("long").alias("delay_seconds"), n.alias("later_rows"),
                 F.lit(found["dated"]).cast("long").alias("dated_rows"), F.lit(found["undated"]).cast("long").alias("undated_rows"))
        for q, b, n in zip(QUANTILES, bounds, later)]).alias("rows")).select(F.inline("rows"))


def votes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, mean useful votes and usefulness classes by month written."""
    rows = ReviewTables(spark, root).reviews().select(
        F.trunc(leading_date("date"), "month").alias("month"), "useful", usefulness("useful").alias("class"))
    names = ("not_useful", "useful", "very_useful")
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("useful").alias("mean_useful_votes"),
        *[F.count_if(F.col("class") == c).alias(n) for c, n in zip(CLASS_NAMES, names)])


def preview_reviews(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` reviews in a fixed order, however the dump is stored."""
    columns = ("review_id", "date", "useful", "funny", "cool", "stars", "text", "user_id", "business_id")
    return (ReviewTables(spark, root).reviews().orderBy(*columns).limit(n)
            .select("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"))
