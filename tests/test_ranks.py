"""Running totals, exact quartiles, drift and ranks against plain Python, on made-up rows."""

import random
from datetime import datetime

import pytest

from revsight.operators.profile import box_stats, distribution_drift, summary_stats
from revsight.plans.drift import COLUMNS, feature_drift
from revsight.sources.schemas import REVIEW_FEED
from tests.fixtures import small_case


def test_quartiles_of_odd_columns(spark):
    rng = random.Random(5)
    nan = float("nan")
    rows = [(rng.choice([None, nan, 1.5, -2.0, rng.uniform(-9, 9)]), None, 7 if i == 4 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, empty double, single long")
    summary = {r["column"]: r for r in summary_stats(df, df.columns).collect()}
    box = {r["column"]: r for r in box_stats(df, df.columns).collect()}
    values = sorted(r[0] for r in rows if r[0] is not None and r[0] == r[0])
    n = len(values)
    assert summary["a"]["count"] == box["a"]["n"] == n
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        assert summary["a"][name] == next(v for i, v in enumerate(values) if i + 1 >= p * n)
        low = int(p * (n - 1))
        part = p * (n - 1) - low
        assert box["a"][name] == pytest.approx(values[low] + part * (values[min(low + 1, n - 1)] - values[low]))
    assert tuple(summary["empty"])[1:] == (0, *[None] * 7) and tuple(box["empty"])[1:] == (0, *[None] * 5, 0)
    assert tuple(summary["single"])[1:] == (1, 7.0, None, *[7.0] * 5) and tuple(box["single"])[1:] == (1, *[7.0] * 5, 0)


def test_drift_equals_brute_force(spark):
    rng = random.Random(7)
    sides = [[(rng.choice([None, float("nan"), 3.0, rng.gauss(shift, 2)]), 1.0 if shift else None) for _ in range(150 + 50 * shift)] for shift in (0, 1)]
    frames = [spark.createDataFrame(rows, "a double, late double") for rows in sides]
    found = {r["column"]: r for r in distribution_drift(*frames, ["a", "late"]).collect()}
    old, new = ([r[0] for r in rows if r[0] is not None and r[0] == r[0]] for rows in sides)
    distance = max(abs(sum(x <= v for x in old) / len(old) - sum(x <= v for x in new) / len(new)) for v in old + new)
    assert found["a"]["distance"] == pytest.approx(distance)
    assert found["a"]["before_mean"] == pytest.approx(sum(old) / len(old)) and found["a"]["after_mean"] == pytest.approx(sum(new) / len(new))
    assert found["a"]["before_missing"] == pytest.approx(1 - len(old) / 150)
    assert tuple(found["late"])[1:] == (None, 1.0, 1.0, 0.0, None)
    assert distribution_drift(frames[0], frames[0], ["a"]).first()["distance"] == 0
    assert tuple(distribution_drift(frames[0].limit(0), frames[0].limit(0), ["a"]).first())[1:] == (None,) * 5


def test_drift_of_joined_features(spark):
    reviews, users = small_case(spark)
    feed = spark.createDataFrame([(1, datetime(2022, 1, 1), "n1", "u1", "b", 5.0, "a b", "2022-01-01 00:00:00"),
                                  (2, datetime(2022, 1, 2), "n1", None, "b", 5.0, None, "2022-01-01 00:00:00")], REVIEW_FEED)
    found = {r["column"]: r for r in feature_drift(reviews, feed, users).collect()}
    assert set(found) == set(COLUMNS)
    assert found["user_review_count"]["feed_mean"] == 10 and found["user_review_count"]["feed_missing"] == 0.5
    assert found["text_words"]["feed_mean"] == 2 and found["stars"]["distance"] == 0.8
