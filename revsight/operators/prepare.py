"""Projection, the review-author join and the derived review columns.

The join of reviews to authors is the one large shuffle of the feature job.
Authors grow with the data, so it is never forced to broadcast. A few authors
write a large share of all reviews; adaptive execution splits theirs over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.functions import (leading_date, signup_age, text_length,
                                text_words, usefulness)

REVIEW_COLUMNS = ("user_id", "stars", "useful_votes", "text", "date", "review_id")

# Author attributes kept by the feature job, in output order; each is
# prefixed with 'user_' after the join.
USER_ATTRIBUTES = ("review_count", "useful", "funny", "cool", "yelping_since",
                   "elite", "fans", "average_stars", "compliment_cool",
                   "compliment_cute", "compliment_list")

ENRICHED_COLUMNS = REVIEW_COLUMNS + tuple(f"user_{c}" for c in USER_ATTRIBUTES)

# Columns that are mean-imputed in the feature table, in table order.
IMPUTED_COLUMNS = ("stars", "user_age", "user_review_count", "user_cool",
                   "user_funny", "user_fans", "user_average_stars",
                   "user_compliment_cool", "user_compliment_cute",
                   "user_compliment_list")

# The feature table, in stored order.
FEATURE_COLUMNS = IMPUTED_COLUMNS + ("usefulness", "text_length", "text_words",
                                     "text_tfidf", "text", "review_id")


def rename_votes(reviews: DataFrame) -> DataFrame:
    """Review ``useful`` becomes ``useful_votes``."""
    return reviews.withColumnRenamed("useful", "useful_votes")


def project_reviews(reviews: DataFrame, parse_date: bool = True,
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The review columns the feature job reads (plus ``keep``); ``date``
    parsed to a date.

    Review inputs without a votes column (new reviews awaiting a label) get
    NULL votes."""
    if "useful_votes" not in reviews.columns:
        reviews = rename_votes(reviews) if "useful" in reviews.columns else \
            reviews.withColumn("useful_votes", F.lit(None).cast("bigint"))
    out = reviews.select(*REVIEW_COLUMNS, *keep)
    if parse_date:
        out = out.withColumn("date", leading_date("date"))
    return out


def prefix_users(users: DataFrame, matched_flag: bool = False) -> DataFrame:
    """The join key and the kept author attributes, prefixed ``user_``;
    optionally a constant ``user_matched`` flag that is NULL after the left
    join for reviews without an author row."""
    flag = [F.lit(True).alias("user_matched")] if matched_flag else []
    return users.select("user_id", *[F.col(c).alias(f"user_{c}") for c in USER_ATTRIBUTES], *flag)


def enrich_reviews(reviews: DataFrame, users: DataFrame, keep: tuple[str, ...] = (),
                   matched_flag: bool = False) -> DataFrame:
    """Left join of reviews to their authors.

    Every review is kept; reviews with a NULL or unknown author get NULL
    ``user_`` columns, and an author listed twice doubles its reviews. Column
    order: ``user_id, stars, useful_votes, text, date, review_id`` and the
    eleven ``user_`` attributes. ``keep`` names extra review columns to carry
    through; ``matched_flag`` adds boolean ``matched`` (whether an author row
    was found). Adaptive execution splits the reviews of very active authors,
    and those without an author, over several tasks."""
    joined = project_reviews(reviews, keep=keep).join(prefix_users(users, matched_flag), "user_id", "left")
    flag = [F.coalesce(F.col("user_matched"), F.lit(False)).alias("matched")] if matched_flag else []
    return joined.select(*ENRICHED_COLUMNS, *keep, *flag)


def with_review_measures(df: DataFrame, votes: str = "useful_votes") -> DataFrame:
    """Adds ``text_length``, ``text_words`` and ``usefulness``."""
    return (df.withColumn("text_length", text_length("text"))
              .withColumn("text_words", text_words("text"))
              .withColumn("usefulness", usefulness(votes)))


def with_user_age(df: DataFrame, since: str = "user_yelping_since") -> DataFrame:
    """Adds ``user_age``: sign-up year minus 1970, NULL when unreadable."""
    return df.withColumn("user_age", signup_age(since))


def cast_stars(df: DataFrame) -> DataFrame:
    """Stars truncated to int; NaN and unreadable values become NULL."""
    return df.withColumn("stars", F.col("stars").try_cast("int"))


def review_measures(reviews: DataFrame) -> DataFrame:
    """Raw reviews with ``useful_votes``, ``text_length`` and ``text_words``
    (repeats kept): the table the review profiles are computed over."""
    r = rename_votes(reviews)
    return (r.withColumn("text_length", text_length("text"))
             .withColumn("text_words", text_words("text")))


def joined_profile_frame(reviews: DataFrame, users: DataFrame, **join_opts) -> DataFrame:
    """Reviews joined to authors plus ``user_age``, ``text_length`` and
    ``text_words``: the table the joined profiles are computed over."""
    j = enrich_reviews(reviews, users, **join_opts)
    j = with_user_age(j)
    return (j.withColumn("text_length", text_length("text"))
             .withColumn("text_words", text_words("text")))
