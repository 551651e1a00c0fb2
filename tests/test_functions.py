from pyspark.sql import functions as F

from revsight.functions import (label_id, leading_date, signup_age, text_length,
                                text_words, tokens, usefulness)
from revsight.functions.hashing import uniform


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_text_edges(spark):
    cases = [("", 0, 1, [""]), (" ", 1, 2, []), ("A  b ", 5, 4, ["a", "", "b"]),
             ("\nA", 2, 1, ["", "a"]), ("a\nb\tc", 5, 1, ["a", "b", "c"]),
             ("a b", 3, 1, ["a b"]), ("Hi, hi!", 7, 2, ["hi,", "hi!"]),
             ("x\r\n", 3, 1, ["x"]), ("emoji \U0001F600 ok", 10, 3, ["emoji", "\U0001F600", "ok"])]
    for text, length, words, toks in cases:
        assert _one(spark, text_length, text) == length, text
        assert _one(spark, text_words, text) == words, text
        assert _one(spark, tokens, text) == toks, text


def test_null_text(spark):
    assert _one(spark, text_length, None) is None
    assert _one(spark, text_words, None) is None
    assert _one(spark, tokens, None) == []


def test_tokens_ignore_case(spark):
    upper = _one(spark, tokens, "The CAFÉ  Was GOOD ")
    lower = _one(spark, tokens, "the café  was good ")
    assert upper == lower == ["the", "café", "", "was", "good"]


def test_dates(spark):
    cases = {"2013-05-06 07:08:09": 43, "2018-01-01": 48, "2017-09-12T19:05:37Z": 47,
             "2019-02-30 10:00:00": None, "12/05/2015": None, "": None, None: None,
             "2014/07/01": None, "2015-01-01x": None}
    for text, age in cases.items():
        assert _one(spark, signup_age, text) == age, text
    d = _one(spark, leading_date, "2016-02-29 00:00:00")
    assert str(d) == "2016-02-29"


def test_labels(spark):
    votes = [(None,), (0,), (1,), (2,), (4,), (5,), (100,)]
    df = spark.createDataFrame(votes, "v bigint").select(usefulness("v").alias("u"))
    got = [r["u"] for r in df.collect()]
    assert got == ["Useful", "Not useful", "Not useful", "Useful", "Useful", "Very useful", "Very useful"]
    ids = spark.createDataFrame([(n,) for n in ["Not useful", "Useful", "Very useful"]], "n string")
    assert [r[0] for r in ids.select(label_id("n")).collect()] == [0, 1, 2]


def test_uniform_is_stable_and_spread(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("k"))
    u1 = df.select(uniform("k", "split", 42).alias("u"))
    u2 = df.repartition(7).select(uniform("k", "split", 42).alias("u"))
    assert sorted(r[0] for r in u1.collect()) == sorted(r[0] for r in u2.collect())
    stats = u1.agg(F.min("u"), F.max("u"), F.avg("u")).first()
    assert stats[0] >= 0 and stats[1] < 1 and abs(stats[2] - 0.5) < 0.01
