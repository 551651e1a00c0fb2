"""The profiling report: every profile of raw reviews, users and their join,
written as Parquet tables under one folder.

The three input frames (reviews, users and the numbers of reviews joined to
authors) are persisted for the duration of the report, since each is read by
several one-pass profiles, and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from revsight.functions import usefulness
from revsight.operators import language, profile
from revsight.operators.prepare import joined_profile_frame, review_measures
from revsight.plans.reports import JOINED_NUMERIC, REVIEW_NUMERIC, TARGET
from revsight.session import scratch_path
from revsight.sources import ReviewTables


def profile_tables(reviews: DataFrame, users: DataFrame, j: DataFrame) -> dict[str, DataFrame]:
    """The report's tables by name (lazy; the caller persists the inputs).
    ``j`` has the numbers of reviews joined to authors."""
    r = review_measures(reviews).withColumn("usefulness", usefulness("useful_votes"))
    corr = profile.target_correlation(j, JOINED_NUMERIC, TARGET)
    top = profile.top_correlated(corr, TARGET)
    top_cols = [row["column"] for row in top.collect()]
    return {
        "review_summary": profile.summary_stats(r, REVIEW_NUMERIC),
        "user_summary": profile.summary_stats(users, profile.numeric_columns(users)),
        "review_quantiles": profile.approx_quantiles(r, ["useful_votes", "text_length", "text_words"]),
        "histograms": profile.histograms(r, ["useful_votes", "text_length", "text_words"], 20),
        "user_age_histogram": profile.histograms(j, ["user_age"], 10),
        "box_stats": profile.box_stats(r, ["useful_votes", "text_length", "text_words"]),
        "class_counts": profile.class_counts(r),
        "class_means": profile.class_means(r, REVIEW_NUMERIC),
        "language_counts": language.language_counts(reviews),
        "text_correlation": profile.target_correlation(r, REVIEW_NUMERIC, TARGET),
        "target_correlation": corr,
        "top_correlated": top,
        "compliment_correlation": profile.correlation_matrix(users, profile.column_family(users)),
        "missing_counts": profile.missing_counts(j, JOINED_NUMERIC),
        "feature_target_density": profile.density_grid(j, top_cols, TARGET, 20),
    }


def write_report(spark: SparkSession, reviews: DataFrame, users: DataFrame, out: str) -> DataFrame:
    """Write every profile under ``out/<name>`` and return an index
    (table, rows, path)."""
    reviews = reviews.persist(StorageLevel.MEMORY_AND_DISK)
    users = users.persist(StorageLevel.MEMORY_AND_DISK)
    joined = joined_profile_frame(reviews, users).select(JOINED_NUMERIC).persist(StorageLevel.MEMORY_AND_DISK)
    index = []
    try:
        for name, table in profile_tables(reviews, users, joined).items():
            path = f"{out}/{name}"
            table.write.mode("errorifexists").parquet(path)
            index.append((name, spark.read.parquet(path).count(), path))
    finally:
        joined.unpersist()
        reviews.unpersist()
        users.unpersist()
    return spark.createDataFrame(index, "table string, rows bigint, path string")


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    t = ReviewTables(spark, root)
    return write_report(spark, t.reviews(), t.users(), scratch_path(spark, "profile"))
