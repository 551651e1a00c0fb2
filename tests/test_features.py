import math

import pytest
from pyspark.ml.feature import HashingTF

from revsight.operators.prepare import FEATURE_COLUMNS, enrich_reviews
from revsight.plans import features
from revsight.sources.schemas import FEEDBACK_SCHEMAS
from tests.fixtures import small_case


def test_small_case_features(spark):
    reviews, users = small_case(spark)
    out = features.review_features(reviews, users, min_df=2)
    assert out.columns == list(FEATURE_COLUMNS)
    rows = {r["review_id"]: r for r in out.collect()}
    expect = {  # stars, user_age, user_review_count, user_average_stars, usefulness, length, words
        "r1": (5, 43, 10, 4.5, "Not useful", 9, 2), "r2": (4, 43, 10, 4.5, "Not useful", 11, 4),
        "r3": (3, 48, 3, 2.0, "Useful", 8, 1), "r4": (3, 45, 6, 3.0, "Useful", 11, 2),
        "r5": (1, 45, 6, 3.2, "Very useful", 0, 1), "r6": (4, 48, 3, 2.0, "Very useful", 4, 1)}
    for rid, (stars, age, count, avg, label, length, words) in expect.items():
        r = rows[rid]
        assert (r["stars"], r["user_age"], r["user_review_count"], r["usefulness"],
                r["text_length"], r["text_words"]) == (stars, age, count, label, length, words), rid
        assert r["user_average_stars"] == pytest.approx(avg)
    htf = HashingTF(numFeatures=1 << 18)
    good, food, empty = htf.indexOf("good"), htf.indexOf("food"), htf.indexOf("")
    assert (good, food, empty) == (113432, 121133, 249180)
    w_good, w_food = math.log(7 / 4), math.log(7 / 3)
    v1 = rows["r1"]["text_tfidf"]
    assert v1[good] == pytest.approx(w_good) and v1[food] == pytest.approx(w_food)
    v2 = rows["r2"]["text_tfidf"]
    assert v2[good] == pytest.approx(2 * w_good) and v2[empty] == pytest.approx(w_food)
    assert all(x == 0 for x in rows["r4"]["text_tfidf"].values)


def test_left_join_keeps_and_multiplies(spark):
    reviews, users = small_case(spark)
    assert enrich_reviews(reviews, users).count() == 6
    doubled = enrich_reviews(reviews, users.union(users.where("user_id = 'u1'")))
    assert doubled.count() == 8


def test_join_splits_very_active_authors(spark):
    """One author has most reviews and many have none: their rows are dealt to several tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in settings}
    reviews = spark.range(40_000).selectExpr(
        "cast(id as string) review_id", "case when id % 4 = 0 then null when id % 4 < 3 then 'hot' else concat('u', id) end user_id",
        "'b' business_id", "4D stars", "id useful", "0L funny", "0L cool", "md5(cast(id as string)) text", "'2020-01-01' date").repartition(8)
    names = {f.name: f.dataType.simpleString() for f in FEEDBACK_SCHEMAS["users"]}
    users = spark.range(500).selectExpr(*[
        "if(id = 0, 'hot', concat('other', id)) user_id" if n == "user_id" else f"cast(1 as {t}) {n}" for n, t in names.items()])
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = enrich_reviews(reviews, users, matched_flag=True)
        assert joined.where("matched").count() == 20_000 and joined.count() == 40_000
        joined.collect()
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_config_rejects_unknown_and_mistyped(spark):
    base = {"output_path": "/x", "tag": "t", "transform_path": "/y"}
    features.FeatureJobConfig.from_dict(base)
    with pytest.raises(ValueError):
        features.FeatureJobConfig.from_dict({**base, "split_config": {"train": 1.0}})
    with pytest.raises(TypeError):
        features.FeatureJobConfig.from_dict({**base, "min_df": "80"})


def test_fit_once_apply_unchanged(spark, workdir):
    reviews, users = small_case(spark)
    cfg = features.FeatureJobConfig.from_dict({
        "output_path": f"{workdir}/store", "tag": "a", "transform_path": f"{workdir}/tf",
        "language": None, "min_df": 1, "splits": {"train": 0.5, "test": 0.5}})
    first = features.train_feature_store(spark, reviews, users, cfg)
    with pytest.raises(FileExistsError):
        features.train_feature_store(spark, reviews, users, cfg)
    # Reusing the saved transforms: features of every row are unchanged.
    cfg2 = features.FeatureJobConfig.from_dict({**cfg.__dict__, "tag": "b"})
    second = features.train_feature_store(spark, reviews, users, cfg2)
    key = ["review_id", "split"]
    a = {tuple(r[k] for k in key): r for r in first.collect()}
    b = {tuple(r[k] for k in key): r for r in second.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["text_tfidf"] == b[k]["text_tfidf"] and a[k]["user_age"] == b[k]["user_age"]
    general = features.inference_feature_store(
        spark, reviews.drop("useful"), users, f"{workdir}/store", "feed", f"{workdir}/tf")
    assert general.where("usefulness IS NOT NULL").count() == 0
    assert general.count() == 6
    with pytest.raises(FileNotFoundError):
        features.inference_feature_store(spark, reviews, users, f"{workdir}/store", "x",
                                         f"{workdir}/tf", "missing")
    from revsight.sources import feature_store
    with pytest.raises(FileNotFoundError):
        feature_store.read_split(spark, f"{workdir}/store", "a", "validation")
    assert feature_store.read_split(spark, f"{workdir}/store", "a", "train").columns == list(FEATURE_COLUMNS)
