"""Whether saved transforms and models still fit the reviews that come in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsight.operators.prepare import IMPUTED_COLUMNS, joined_profile_frame
from revsight.operators.profile import distribution_drift
from revsight.sources import ReviewTables

COLUMNS = [*IMPUTED_COLUMNS, "text_length", "text_words"]


def feature_drift(dump: DataFrame, feed: DataFrame, users: DataFrame) -> DataFrame:
    """Means, shares of missing values and distance between the distributions of each numeric feature in the dump,
    which models were trained on, and in the feed. Values are raw: not truncated, imputed or scaled. Every delivery
    of a feed row counts."""
    drift = distribution_drift(joined_profile_frame(dump, users), joined_profile_frame(feed, users), COLUMNS)
    return drift.selectExpr("column", "before_mean as dump_mean", "after_mean as feed_mean",
                            "before_missing as dump_missing", "after_missing as feed_missing", "distance")


def dataset_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift between a dataset's dump and its feed."""
    t = ReviewTables(spark, root)
    return feature_drift(t.reviews(), t.review_feed(), t.users())
