import collections
import math

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from revsight.operators import text
from revsight.sources import ReviewTables


def _docs(spark):
    texts = ["a b a", "B  c", "", " ", None, "c\tc\nc ", "x y z a"]
    return spark.createDataFrame([(f"d{i}", t) for i, t in enumerate(texts)] + [("d0", "a b a")],
                                 "review_id string, text string")


def _tok(t):
    if t is None:
        return []
    if t == "":
        return [""]
    import re
    pieces = re.split("[ \t\n\x0b\x0c\r]", t.lower())
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def test_term_counts_brute_force(spark):
    df = _docs(spark)
    got = collections.Counter(map(tuple, text.term_counts(df).collect()))
    expect = collections.Counter()
    for rid, t in df.collect():
        for term, c in collections.Counter(_tok(t)).items():
            expect[(rid, term, c)] += 1
    assert got == expect


def test_document_frequency_and_tfidf_terms(spark):
    df = _docs(spark)
    n = df.count()
    vocab = {r["term"]: r for r in text.term_document_frequency(df, min_df=2).collect()}
    docs = [set(_tok(t)) for _, t in df.collect()]
    for term, r in vocab.items():
        d = sum(term in s for s in docs)
        assert r["doc_freq"] == d >= 2
        assert abs(r["idf"] - math.log((n + 1) / (d + 1))) < 1e-12
    assert set(vocab) == {t for s in docs for t in s if sum(t in x for x in docs) >= 2}
    terms = text.tfidf_terms(df, min_df=2).collect()
    assert all(abs(r["tfidf"] - r["count"] * vocab[r["term"]]["idf"]) < 1e-12 for r in terms)


def test_hashed_forms_agree_with_terms(spark, mid_root):
    r = ReviewTables(spark, mid_root).reviews()
    tf = text.hashed_term_frequency(r.select("review_id", "text"))
    sums = tf.select(F.aggregate(F.unwrap_udt("tf").getField("values"), F.lit(0.0), lambda a, x: a + x).alias("s"),
                     F.size(text.tokens("text")).alias("n"))
    assert sums.where("s != n").count() == 0

    # Bucket document frequencies equal term document frequencies regrouped
    # by bucket, with each term's bucket taken from HashingTF itself.
    htf = HashingTF(numFeatures=1 << 18, inputCol="one", outputCol="h")
    dedup = r.select("text").withColumn("rk", F.monotonically_increasing_id()).cache()
    pairs = text.term_counts(dedup, ("rk",)).select("rk", "term")
    buckets = htf.transform(pairs.select("term", F.array("term").alias("one")).distinct())
    buckets = buckets.select("term", F.unwrap_udt("h").getField("indices")[0].alias("bucket"))
    regrouped = (pairs.join(buckets, "term").select("rk", "bucket").distinct()
                 .groupBy("bucket").count())
    weights = text.idf_weights(dedup, min_df=80)
    joined = regrouped.join(weights, "bucket", "full_outer")
    assert joined.where("count IS NULL OR doc_freq IS NULL OR count != doc_freq").count() == 0
    assert htf.indexOf("the") == 95889
    vec = text.tfidf_vectors(dedup, min_df=80, keep=("rk",)).first()["text_tfidf"]
    assert vec.size == 1 << 18


def test_vocabulary_size(spark):
    df = _docs(spark)
    row = text.vocabulary_size(df, min_df=2).first()
    all_tokens = [t for _, x in df.collect() for t in _tok(x)]
    assert row["tokens"] == len(all_tokens)
    assert row["distinct_terms"] == len(set(all_tokens))
