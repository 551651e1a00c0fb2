import math
import random

import pytest
from pyspark.sql import functions as F

from revsight.operators import profile
from tests.fixtures import small_case


def _values(spark, seed=1, n=500):
    rnd = random.Random(seed)
    rows = [(float(rnd.choice([0, 0, 0, 1, 2, 3, 7, 40])) if i % 13 else None,
             float("nan") if i % 17 == 0 else rnd.random() * 10, 5.0) for i in range(n)]
    return spark.createDataFrame(rows, "a double, b double, c double"), rows


def _present(vals):
    return sorted(v for v in vals if v is not None and not math.isnan(v))


def test_summary_matches_definition(spark):
    df, rows = _values(spark)
    out = {r["column"]: r for r in profile.summary_stats(df, ["a", "b", "c"]).collect()}
    for i, c in enumerate("abc"):
        vals = _present([r[i] for r in rows])
        n = len(vals)
        assert out[c]["count"] == n
        assert out[c]["mean"] == pytest.approx(sum(vals) / n)
        for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            expect = next(v for j, v in enumerate(vals) if (j + 1) >= q * n)
            assert out[c][name] == expect
    assert out["c"]["stddev"] == 0


def test_histogram_brute_force(spark):
    df, rows = _values(spark)
    hist = profile.histograms(df, ["a", "b", "c"], 20).collect()
    for i, c in enumerate("abc"):
        vals = _present([r[i] for r in rows])
        bins = [r for r in hist if r["column"] == c]
        assert sum(r["frequency"] for r in bins) == len(vals)
        lo, hi = vals[0], vals[-1]
        if lo == hi:
            assert len(bins) == 1
            continue
        assert len(bins) == 20
        for b in bins:
            inside = [v for v in vals if b["lower"] <= v < b["upper"] or (b["bin"] == 20 and v == hi)]
            assert len(inside) == b["frequency"]


def test_box_stats(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5, 6, 7, 8, 100]], "v double")
    r = profile.box_stats(df, ["v"]).first()
    assert (r["q1"], r["median"], r["q3"]) == (3.0, 5.0, 7.0)
    assert (r["lower_whisker"], r["upper_whisker"], r["outliers"]) == (1.0, 8.0, 1)


def test_correlation_null_modes(spark):
    from revsight.operators.prepare import joined_profile_frame
    reviews, users = small_case(spark)
    j = joined_profile_frame(reviews, users)
    zero = {r["column"]: r["r"] for r in profile.target_correlation(j, ["user_review_count", "useful_votes"],
                                                                     "useful_votes").collect()}
    pair = {r["column"]: r["r"] for r in profile.target_correlation(j, ["user_review_count"], "useful_votes",
                                                                     "pairwise").collect()}
    assert zero["user_review_count"] == pytest.approx(-0.184982, abs=1e-6)
    assert pair["user_review_count"] == pytest.approx(-0.588934, abs=1e-6)
    assert zero["useful_votes"] == pytest.approx(1.0)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert profile.target_correlation(df, ["x"], "y").first()["r"] is None
    m = {(r["a"], r["b"]): r for r in profile.correlation_matrix(df, ["x", "y"]).collect()}
    assert m[("y", "y")]["r"] == pytest.approx(1.0) and m[("x", "y")]["r"] is None
    assert m[("x", "y")]["rows"] == 3


def test_missing_counts(spark):
    df, rows = _values(spark)
    out = {r["column"]: r for r in profile.missing_counts(df, ["a", "b"]).collect()}
    assert out["a"]["missing"] == sum(1 for r in rows if r[0] is None)
    assert out["b"]["missing"] == sum(1 for r in rows if math.isnan(r[1]))
    assert out["a"]["rows"] == len(rows)
