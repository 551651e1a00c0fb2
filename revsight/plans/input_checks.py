"""Checks of the raw dumps before a feature run: how many rows break each rule, and which."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.functions import leading_date
from revsight.session import scratch_path
from revsight.sources import ReviewTables


def _outside(column: str, low: float, high: float) -> Column:
    """NULL, NaN or not between the bounds."""
    return F.coalesce(F.isnan(column) | ~F.col(column).between(low, high), F.lit(True))


REVIEW_RULES = {
    "author_missing": lambda: F.col("user_id").isNull(),
    "author_unknown": lambda: F.col("user_id").isNotNull() & F.col("author_known").isNull(),
    "stars_invalid": lambda: _outside("stars", 1, 5),
    "votes_invalid": lambda: F.coalesce(F.col("useful") < 0, F.lit(True)),
    "text_missing": lambda: F.coalesce(F.col("text") == "", F.lit(True)),
    "date_invalid": lambda: leading_date("date").isNull(),
    "id_repeated": lambda: F.col("repeated").isNotNull(),
}
USER_RULES = {
    "signup_invalid": lambda: leading_date("yelping_since").isNull(),
    "average_stars_invalid": lambda: _outside("average_stars", 1, 5),
    "id_repeated": lambda: F.col("repeated").isNotNull(),
}


def broken_rules(rows: DataFrame, rules: dict) -> DataFrame:
    """The rows that break a rule, with the names of all that they break in ``broken``."""
    names = F.array(*[F.when(rule(), F.lit(name)) for name, rule in rules.items()])
    return rows.withColumn("broken", F.array_compact(names)).where(F.size("broken") > 0)


def _with_repeats(rows: DataFrame, key: str) -> DataFrame:
    again = rows.groupBy(key).agg(F.count(F.lit(1)).alias("repeated")).where("repeated > 1")
    return rows.join(again, key, "left")


def _report(source: str, rows: DataFrame, failing: DataFrame, rules: dict) -> DataFrame:
    found = failing.select(F.explode("broken").alias("rule")).groupBy("rule").agg(F.count(F.lit(1)).alias("failed"))
    listed = rows.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.explode(F.array(*map(F.lit, rules))).alias("rule"))
    return listed.join(found, "rule", "left").select(
        F.lit(source).alias("source"), "rule", "rows", F.coalesce("failed", F.lit(0)).cast("long").alias("failed"))


def validate_inputs(reviews: DataFrame, users: DataFrame, failing_path: str) -> DataFrame:
    """Rows and failing rows for each rule of both dumps. Every failing row is written whole, with the
    names of the rules it breaks, to ``reviews`` and ``users`` under ``failing_path``. Rows are
    neither changed nor dropped, and ids are compared exactly."""
    known = users.select("user_id", F.lit(True).alias("author_known")).distinct()
    checks = (("reviews", reviews, _with_repeats(reviews, "review_id").join(known, "user_id", "left"), REVIEW_RULES),
              ("users", users, _with_repeats(users, "user_id"), USER_RULES))
    reports = []
    for source, rows, prepared, rules in checks:
        path = f"{failing_path.rstrip('/')}/{source}"
        broken_rules(prepared, rules).select(*rows.columns, "broken").write.parquet(path)
        reports.append(_report(source, rows, rows.sparkSession.read.parquet(path), rules))
    return reports[0].unionByName(reports[1])


def dataset_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rules that the raw dumps of a dataset folder break."""
    t = ReviewTables(spark, root)
    return validate_inputs(t.reviews(), t.users(), scratch_path(spark, "failing-rows"))
