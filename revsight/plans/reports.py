"""Dataset-level jobs: each takes a session and the folder of a dataset's raw
tables (see :class:`revsight.sources.ReviewTables`) and returns a DataFrame.

These are the entry points a scheduler calls; they wire the readers to the
operators with the parameters the review data uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions import label_id, leading_date, signup_age, usefulness
from revsight.functions.text import text_length, text_words, tokens
from revsight.operators import language, metrics, profile, sampling, text
from revsight.operators.impute import impute_fit as fit_means
from revsight.operators.prepare import (IMPUTED_COLUMNS, enrich_reviews,
                                        joined_profile_frame, review_measures)
from revsight.sources import ReviewTables

REVIEW_NUMERIC = ["stars", "useful_votes", "funny", "cool", "text_length", "text_words"]
JOINED_NUMERIC = ["stars", "useful_votes", "user_review_count", "user_useful", "user_funny",
                  "user_cool", "user_fans", "user_average_stars", "user_compliment_cool",
                  "user_compliment_cute", "user_compliment_list", "user_age",
                  "text_length", "text_words"]
TARGET = "useful_votes"
RAW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
               "text", "date"]


def _tables(spark: SparkSession, root: str) -> ReviewTables:
    return ReviewTables(spark, root)


# --- preparation ---------------------------------------------------------

def enriched_reviews(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich_reviews(t.reviews(), t.users())


def usefulness_labels(spark: SparkSession, root: str) -> DataFrame:
    r = _tables(spark, root).reviews()
    return r.select("review_id", F.col("useful").alias("useful_votes"),
                    usefulness("useful").alias("usefulness"))


def encoded_labels(spark: SparkSession, root: str) -> DataFrame:
    r = _tables(spark, root).reviews()
    return (r.select("review_id", usefulness("useful").alias("usefulness"))
             .withColumn("label", label_id("usefulness")))


def review_text_stats(spark: SparkSession, root: str) -> DataFrame:
    r = _tables(spark, root).reviews()
    return r.select("review_id", text_length("text").alias("text_length"),
                    text_words("text").alias("text_words"))


def user_signup_age(spark: SparkSession, root: str) -> DataFrame:
    u = _tables(spark, root).users()
    return u.select("user_id", leading_date("yelping_since").alias("signup_date"),
                    signup_age("yelping_since").alias("user_age"))


def sampled_reviews(spark: SparkSession, root: str, rate: float = 0.1) -> DataFrame:
    return sampling.sample_fraction(_tables(spark, root).reviews(), rate)


def review_splits(spark: SparkSession, root: str) -> DataFrame:
    r = _tables(spark, root).reviews()
    return sampling.split_train_test(r).select("review_id", "split")


def exact_review_sample(spark: SparkSession, root: str, n: int = 150_000) -> DataFrame:
    return sampling.sample_exact(_tables(spark, root).reviews(), n)


def review_holdout(spark: SparkSession, root: str, fraction: float = 0.9) -> DataFrame:
    r = _tables(spark, root).reviews()
    return sampling.validation_holdout(r, fraction).select("review_id", "holdout")


def unsampled_reviews(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    r = _tables(spark, root).reviews()
    return sampling.sample_complement(r, sampling.sample_exact(r, n))


def review_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    r = _tables(spark, root).reviews()
    labelled = r.select("review_id", label_id(usefulness("useful")).alias("label"), *[
        c for c in r.columns if c != "review_id"])
    return sampling.stratified_folds(labelled, "label", k).select("review_id", "label", "fold")


# --- language ------------------------------------------------------------

def detected_languages(spark: SparkSession, root: str) -> DataFrame:
    r = _tables(spark, root).reviews()
    return language.with_language(r.select("review_id", "text")).select("review_id", "lang")


def english_reviews(spark: SparkSession, root: str, lang: str = "en",
                    sample_rate: float = 1.0) -> DataFrame:
    return language.filter_language(_tables(spark, root).reviews(), lang, sample_rate)


def reviews_per_language(spark: SparkSession, root: str) -> DataFrame:
    return language.language_counts(_tables(spark, root).reviews())


def trained_language_labels(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return language.train_language_detector(t.reviews(), t.review_langs())


# --- text ----------------------------------------------------------------

def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    r = _tables(spark, root).reviews()
    return r.select("review_id", tokens("text").alias("tokens"))


def review_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return text.term_counts(_tables(spark, root).reviews())


def review_vocabulary(spark: SparkSession, root: str, min_df: int = text.DEFAULT_MIN_DF) -> DataFrame:
    return text.term_document_frequency(_tables(spark, root).reviews(), min_df)


def review_tfidf_terms(spark: SparkSession, root: str, min_df: int = text.DEFAULT_MIN_DF) -> DataFrame:
    return text.tfidf_terms(_tables(spark, root).reviews(), min_df)


def review_idf_weights(spark: SparkSession, root: str, min_df: int = text.DEFAULT_MIN_DF) -> DataFrame:
    return text.idf_weights(_tables(spark, root).reviews(), min_df)


def review_tf_vectors(spark: SparkSession, root: str) -> DataFrame:
    r = _tables(spark, root).reviews()
    return text.hashed_term_frequency(r.select("review_id", "text")).select("review_id", "tf")


def review_tfidf_vectors(spark: SparkSession, root: str, min_df: int = text.DEFAULT_MIN_DF) -> DataFrame:
    return text.tfidf_vectors(_tables(spark, root).reviews(), min_df)


def review_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return text.vocabulary_size(_tables(spark, root).reviews())


# --- profiles of raw reviews ----------------------------------------------

def review_summary(spark: SparkSession, root: str) -> DataFrame:
    return profile.summary_stats(review_measures(_tables(spark, root).reviews()), REVIEW_NUMERIC)


def user_summary(spark: SparkSession, root: str) -> DataFrame:
    u = _tables(spark, root).users()
    return profile.summary_stats(u, profile.numeric_columns(u))


def vote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    r = review_measures(_tables(spark, root).reviews())
    return profile.approx_quantiles(r, ["useful_votes", "text_length", "text_words"])


def votes_histogram(spark: SparkSession, root: str) -> DataFrame:
    r = review_measures(_tables(spark, root).reviews())
    return profile.histograms(r, ["useful_votes"], 20)


def text_size_histograms(spark: SparkSession, root: str) -> DataFrame:
    r = review_measures(_tables(spark, root).reviews())
    return profile.histograms(r, ["text_length", "text_words"], 20)


def user_age_histogram(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return profile.histograms(joined_profile_frame(t.reviews(), t.users()), ["user_age"], 10)


def review_box_stats(spark: SparkSession, root: str) -> DataFrame:
    r = review_measures(_tables(spark, root).reviews())
    return profile.box_stats(r, ["useful_votes", "text_length", "text_words"])


def usefulness_class_counts(spark: SparkSession, root: str) -> DataFrame:
    r = _tables(spark, root).reviews()
    return profile.class_counts(r.select(usefulness("useful").alias("usefulness")))


def usefulness_class_means(spark: SparkSession, root: str) -> DataFrame:
    r = review_measures(_tables(spark, root).reviews()).withColumn("usefulness", usefulness("useful_votes"))
    return profile.class_means(r, REVIEW_NUMERIC)


def review_text_correlation(spark: SparkSession, root: str, nulls: str = "zero") -> DataFrame:
    r = review_measures(_tables(spark, root).reviews())
    out = profile.target_correlation(r, REVIEW_NUMERIC, TARGET, nulls)
    return out.orderBy(F.desc_nulls_last("r"), "column")


# --- profiles of the join --------------------------------------------------

def _joined(spark: SparkSession, root: str, **opts) -> DataFrame:
    t = _tables(spark, root)
    return joined_profile_frame(t.reviews(), t.users(), **opts)


def joined_target_correlation(spark: SparkSession, root: str) -> DataFrame:
    return profile.target_correlation(_joined(spark, root), JOINED_NUMERIC, TARGET, "zero")


def top_correlated_features(spark: SparkSession, root: str, k: int = 4,
                            absolute: bool = False) -> DataFrame:
    return profile.top_correlated(joined_target_correlation(spark, root), TARGET, k, absolute)


def compliment_correlation(spark: SparkSession, root: str) -> DataFrame:
    u = _tables(spark, root).users()
    return profile.correlation_matrix(u, profile.column_family(u, "compliment"))


def joined_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.missing_counts(_joined(spark, root), JOINED_NUMERIC)


def joined_missing_rows(spark: SparkSession, root: str, column: str = "user_age") -> DataFrame:
    j = _joined(spark, root, matched_flag=True)
    return profile.missing_rows(j, column, ["review_id", "user_id", "matched", "user_yelping_since"])


def feature_target_density(spark: SparkSession, root: str) -> DataFrame:
    j = _joined(spark, root)
    top = [r["column"] for r in top_correlated_features(spark, root).collect()]
    return profile.density_grid(j, top, TARGET, 20)


def usefulness_slice(spark: SparkSession, root: str) -> DataFrame:
    """How text length and author age differ between usefulness classes."""
    j = _joined(spark, root, matched_flag=True).withColumn("usefulness", usefulness("useful_votes"))
    return j.groupBy("usefulness").agg(
        F.count(F.lit(1)).cast("bigint").alias("reviews"),
        F.count_if("matched").cast("bigint").alias("with_user"),
        F.avg("text_length").alias("mean_text_length"),
        F.avg("user_age").alias("mean_user_age"),
        F.sum("text_length").cast("bigint").alias("sum_text_length"),
        F.sum("user_age").cast("bigint").alias("sum_user_age"))


def impute_means(spark: SparkSession, root: str) -> DataFrame:
    from revsight.plans.features import derive
    t = _tables(spark, root)
    return fit_means(derive(t.reviews(), t.users()), IMPUTED_COLUMNS)


# --- evaluation ------------------------------------------------------------

def predicted_classes(spark: SparkSession, root: str) -> DataFrame:
    return metrics.argmax_predictions(_tables(spark, root).predictions())


def prediction_macro_f1(spark: SparkSession, root: str) -> DataFrame:
    return metrics.macro_f1(_tables(spark, root).predictions())


def prediction_confusion(spark: SparkSession, root: str, normalize: str = "pred") -> DataFrame:
    return metrics.confusion_matrix(_tables(spark, root).predictions(), normalize=normalize)


def prediction_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(_tables(spark, root).predictions())


def prediction_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return metrics.model_leaderboard(_tables(spark, root).predictions())
