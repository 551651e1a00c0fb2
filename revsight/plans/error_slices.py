"""Where models fail: their scores within slices of the reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions import text_words
from revsight.operators.metrics import with_predicted
from revsight.plans.refresh import newest_dump_rows
from revsight.sources import ReviewTables


def magnitude(n: Column) -> Column:
    """The greatest power of ten that isn't above a positive whole number."""
    digits = F.length(n.cast("string"))
    return F.rpad(F.lit("1"), digits, "0").cast("long")


def error_slices(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows, accuracy and macro-F1 of each model by star rating, by the size of the text and by how much
    its author writes (both as powers of ten). Each grouping has all rows of a model: those
    whose review isn't in the dump have a NULL value."""
    found = newest_dump_rows(reviews).select("review_id", "user_id", F.when(~F.isnan("stars"), F.col("stars")).cast("long").alias("stars"),
                                             magnitude(text_words("text")).alias("text_words"))
    wrote = reviews.where("user_id is not null").groupBy("user_id").agg(magnitude(F.count(F.lit(1))).alias("author_reviews"))
    rows = with_predicted(predictions).select("model", "review_id", "label", "predicted").join(found, "review_id", "left").join(wrote, "user_id", "left")
    # The three groupings share one pass; afterwards there are only counts of classes.
    slices = F.array(*[F.struct(F.lit(c).alias("slice_by"), F.col(c).alias("value")) for c in ("stars", "text_words", "author_reviews")])
    group = ("model", "slice_by", "value")
    pairs = (rows.select("model", "label", "predicted", F.inline(slices)).groupBy(*group, "label", "predicted")
             .agg(F.count(F.lit(1)).alias("n")))
    hit = F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(0)
    # Each pair counts for its true class and for the predicted one.
    sides = F.array(F.struct(F.col("label").alias("class"), hit.alias("hits"), F.col("n").alias("rows")),
                    F.struct(F.col("predicted").alias("class"), F.lit(0).cast("long").alias("hits"), F.lit(0).cast("long").alias("rows")))
    classes = (pairs.select(*group, "n", F.inline(sides)).groupBy(*group, "class")
               .agg(F.sum("hits").alias("hits"), F.sum("rows").alias("rows"), F.sum("n").alias("seen")))
    return classes.groupBy(*group).agg(F.sum("rows").alias("rows"), (F.sum("hits") / F.sum("rows")).alias("accuracy"),
                                       F.avg(2 * F.col("hits") / F.col("seen")).alias("macro_f1"))


def dataset_error_slices(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the stored predictions within slices of the dump."""
    t = ReviewTables(spark, root)
    return error_slices(t.predictions(), t.reviews())
