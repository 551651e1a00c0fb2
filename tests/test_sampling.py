import collections

from pyspark.sql import functions as F
from pyspark.sql import Window

from revsight.functions.hashing import selection_key
from revsight.operators import sampling
from revsight.sources import ReviewTables


def _keyed(spark, n, dup_every=7):
    rows = []
    for i in range(n):
        rows.append((f"r{i % (n // 2)}", i % 3, "t" * (i % 5)))
        if i % dup_every == 0:  # exact repeats
            rows.append(rows[-1])
    return spark.createDataFrame(rows, "review_id string, label int, text string")


def test_smallest_k_matches_brute_force(spark):
    df = _keyed(spark, 400)
    key = selection_key("review_id", "exact", 42, *df.columns)
    all_keys = sorted(r[0] for r in df.select(key).collect())
    for k in (1, 10, 57, 200, len(all_keys) - 1):
        marked = sampling.smallest_k_mask(df, key, k)
        got = marked.where("_selected").select(key.alias("k")).collect()
        assert sorted(r[0] for r in got) == all_keys[:k]


def test_sample_exact_is_partition_independent(spark):
    df = _keyed(spark, 600)
    a = sampling.sample_exact(df, 123)
    b = sampling.sample_exact(df.repartition(5), 123)
    assert a.count() == 123
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sampling.sample_exact(df, 10_000).count() == df.count()
    # no row drawn more often than it occurs
    src = collections.Counter(map(tuple, df.collect()))
    for row, c in collections.Counter(map(tuple, a.collect())).items():
        assert c <= src[row]


def test_holdout_exact_and_complete(spark):
    df = _keyed(spark, 500)
    n = df.count()
    out = sampling.validation_holdout(df, 0.9)
    counts = {r["holdout"]: r["count"] for r in out.groupBy("holdout").count().collect()}
    assert counts["train"] == round(0.9 * n)
    assert counts["train"] + counts["validation"] == n


def test_split_shares_key_and_survives_repartition(spark):
    df = _keyed(spark, 4000)
    a = sampling.split_train_test(df)
    b = sampling.split_train_test(df.repartition(3))
    per_key = a.groupBy("review_id").agg(F.countDistinct("split").alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    share = a.select("review_id", "split").distinct().where("split = 'test'").count() / 2000
    assert abs(share - 0.05) < 4 * (0.05 * 0.95 / 2000) ** 0.5


def test_sample_fraction_keeps_keys_together(spark):
    df = _keyed(spark, 4000)
    s = sampling.sample_fraction(df, 0.3)
    kept = {r[0] for r in s.select("review_id").distinct().collect()}
    full = df.where(F.col("review_id").isin(list(kept)))
    assert full.count() == s.count()
    assert sampling.sample_fraction(df, 1.0).count() == df.count()
    assert sampling.sample_fraction(df, 0.0).count() == 0


def test_stratified_folds_balanced(spark):
    df = _keyed(spark, 3000)
    folds = sampling.stratified_folds(df, "label", 5, shards=3)
    assert folds.count() == df.count()
    sizes = folds.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.countDistinct("fold").alias("k"))
    for r in sizes.collect():
        assert r["spread"] <= 1 and r["k"] == 5


def test_complement_is_disjoint_and_complete(spark, mid_root):
    r = ReviewTables(spark, mid_root).reviews()
    sample = sampling.sample_exact(r, 500)
    rest = sampling.sample_complement(r, sample)
    ids = sample.select("review_id").distinct()
    assert rest.join(ids, "review_id").count() == 0
    assert rest.count() + r.join(ids, "review_id").count() == r.count()
