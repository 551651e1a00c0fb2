import pytest
from pyspark.sql import functions as F

from revsight.operators.prepare import enrich_reviews
from revsight.plans import profiling
from revsight.sources import ReviewTables


def test_json_lines_match_parquet_and_report_bad_lines(spark, small_root, workdir):
    reviews = ReviewTables(spark, small_root).reviews().where("not isnan(stars) or stars is null")
    reviews.write.json(f"{workdir}/reviews.json")
    read = ReviewTables(spark, workdir, "json").reviews()
    assert read.exceptAll(reviews).count() == reviews.exceptAll(read).count() == 0
    with open(f"{workdir}/reviews.json/part-cut.json", "w") as out:
        out.write('{"review_id": "cut off')  # deliberately broken for the test
    with pytest.raises(Exception, match="(?i)malformed"):
        ReviewTables(spark, workdir, "json").reviews().collect()
    assert len(ReviewTables(spark, workdir, "json", skip_malformed=True).reviews().collect()) == reviews.count()


def test_join_splits_a_dominant_author(spark, small_root, workdir):
    t = ReviewTables(spark, small_root)
    t.users().dropDuplicates(["user_id"]).write.parquet(f"{workdir}/users.parquet")
    users = ReviewTables(spark, workdir).users()
    one = t.users().where("user_id is not null").first()["user_id"]
    author = F.when(F.rand(1) < 0.6, F.lit(one)).when(F.rand(2) < 0.5, F.lit(None)).otherwise(F.col("user_id"))
    reviews = t.reviews().withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20)))).drop("copy").withColumn("user_id", author)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = enrich_reviews(reviews.repartition(16), users)
        rows = joined.collect()
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(rows) == reviews.count()
    assert "skew=true" in plan


def test_profile_report_writes_every_table(spark, small_root, workdir):
    t = ReviewTables(spark, small_root)
    index = {r["table"]: r for r in profiling.write_report(spark, t.reviews(), t.users(), f"{workdir}/report").collect()}
    assert len(index) == 15 and all(r["rows"] > 0 for r in index.values())
    counts = spark.read.parquet(index["class_counts"]["path"])
    assert "usefulness" in counts.columns
