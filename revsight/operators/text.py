"""Tokens, term counts, document frequencies and TF-IDF.

Two forms are offered. The hashed form (:func:`hashed_term_frequency`,
:func:`fit_idf`) is what the feature table stores: MLlib ``HashingTF`` into
2**18 buckets (MurmurHash3, seed 42) and ``IDF``. The term-level form
(:func:`term_counts`, :func:`term_document_frequency`, :func:`tfidf_terms`)
keeps the words themselves and is exact, at the price of a shuffle by term.

Per-row term counts are computed inside the row (sort the tokens, count the
runs), so no shuffle by review is needed and repeated review rows stay separate.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import IDF, HashingTF, IDFModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsight.functions.text import tokens
from revsight.session import staged

NUM_BUCKETS = 1 << 18
DEFAULT_MIN_DF = 80


def tokenize(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Adds lower-case word tokens (see :func:`revsight.functions.tokens`)."""
    return df.withColumn(out, tokens(text))


def term_counts(df: DataFrame, keep: tuple[str, ...] = ("review_id",), text: str = "text") -> DataFrame:
    """One row per input row and distinct token: ``keep`` columns, ``term``
    and ``count`` (occurrences in the row). Rows without tokens give none.

    The counts are run lengths of the row's sorted tokens; every lambda reads
    only its own arguments, so each row costs one sort."""
    srt = df.select(*keep, F.sort_array(tokens(text)).alias("_srt"))
    n = F.size("_srt")
    # (position, token, previous token) for each sorted token; run starts are
    # the positions where the token differs from the previous one.
    zipped = F.arrays_zip(F.sequence(F.lit(1), F.greatest(n, F.lit(1))).alias("pos"), F.col("_srt").alias("term"),
                          F.concat(F.array(F.lit(None).cast("string")), F.col("_srt")).alias("prev"))
    starts = F.filter(zipped, lambda e: e["term"].isNotNull() & (e["prev"].isNull() | (e["term"] != e["prev"])))
    # Rows without tokens get a NULL array, which inline skips.
    runs = srt.select(*keep, F.when(n > 0, starts).alias("_starts"), n.alias("_n"))
    runs = runs.select(*keep, "_starts", F.transform("_starts", lambda e: e["pos"]).alias("_pos"), "_n")
    nxt = F.concat(F.slice("_pos", 2, F.greatest(F.size("_pos") - 1, F.lit(0))), F.array(F.col("_n") + 1))
    counts = F.zip_with("_pos", nxt, lambda a, b: (b - a).cast("bigint"))
    terms = F.transform("_starts", lambda e: e["term"])
    pairs = runs.select(*keep, F.arrays_zip(terms.alias("term"), counts.alias("count")).alias("_tc"))
    # inline_outer plus a filter above it: a plain inline would get an
    # inferred size() > 0 filter pushed below the projections, re-running
    # the tokenizer there.
    return pairs.select(*keep, F.inline_outer("_tc")).where(F.col("term").isNotNull())


def document_frequency(df: DataFrame, text: str = "text") -> DataFrame:
    """(term, doc_freq) over all rows, repeats counted; partial aggregation
    per partition keeps the shuffle to one row per term and partition."""
    distinct = (df.select(F.explode_outer(F.array_distinct(tokens(text))).alias("term"))
                .where(F.col("term").isNotNull()))
    return distinct.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def idf_value(n_docs, doc_freq):
    """ln((N + 1) / (df + 1)) as a Column expression."""
    return F.log((F.lit(n_docs) + 1.0) / (doc_freq + 1.0))


def term_document_frequency(df: DataFrame, min_df: int = DEFAULT_MIN_DF,
                            text: str = "text") -> DataFrame:
    """Terms in at least ``min_df`` rows with ``doc_freq`` and ``idf``."""
    n = df.count()
    return (document_frequency(df, text).where(F.col("doc_freq") >= F.lit(min_df))
            .withColumn("idf", idf_value(n, F.col("doc_freq"))))


def tfidf_terms(df: DataFrame, min_df: int = DEFAULT_MIN_DF, text: str = "text",
                keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Exact term-level TF-IDF: (keep..., term, count, tfidf) for each row's
    terms that reach ``min_df``. The vocabulary is stored first: adaptive execution
    then picks the join by its real size, and can split the rows of very common terms."""
    vocab = staged(term_document_frequency(df, min_df, text).select("term", "idf"), "vocabulary")
    tc = term_counts(df, keep, text)
    return (tc.join(vocab, "term", "inner")
              .select(*keep, "term", "count", (F.col("count") * F.col("idf")).alias("tfidf")))


def hashing_tf(tokens_col: str = "tokens", out: str = "tf", binary: bool = False) -> HashingTF:
    return HashingTF(inputCol=tokens_col, outputCol=out, numFeatures=NUM_BUCKETS, binary=binary)


def hashed_term_frequency(df: DataFrame, text: str = "text", out: str = "tf") -> DataFrame:
    """Adds a sparse vector of raw token counts in 2**18 hash buckets."""
    return hashing_tf("_tokens", out).transform(tokenize(df, text, "_tokens")).drop("_tokens")


def bucket_document_frequency(df: DataFrame, text: str = "text") -> DataFrame:
    """(bucket, doc_freq) for every bucket holding a token of some row."""
    tf = hashing_tf("_tokens", "_tf", binary=True).transform(tokenize(df.select(text), text, "_tokens"))
    buckets = (tf.select(F.explode_outer(F.unwrap_udt("_tf").getField("indices")).alias("bucket"))
               .where(F.col("bucket").isNotNull()))
    return buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))


def idf_weights(df: DataFrame, min_df: int = DEFAULT_MIN_DF, text: str = "text") -> DataFrame:
    """Hashed IDF weights: (bucket, doc_freq, weight) with weight 0 below
    ``min_df``, exactly as MLlib ``IDF`` fits them."""
    n = df.count()
    d = F.col("doc_freq")
    return (bucket_document_frequency(df, text)
            .withColumn("weight", F.when(d >= F.lit(min_df), idf_value(n, d)).otherwise(F.lit(0.0))))


def fit_idf(df: DataFrame, min_df: int = DEFAULT_MIN_DF, tf_col: str = "tf",
            out: str = "text_tfidf") -> IDFModel:
    return IDF(inputCol=tf_col, outputCol=out, minDocFreq=min_df).fit(df)


def tfidf_vectors(df: DataFrame, min_df: int = DEFAULT_MIN_DF, text: str = "text",
                  keep: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Hashed, unnormalised TF-IDF fitted on ``df`` itself."""
    tf = hashed_term_frequency(df.select(*keep, text), text, "tf").persist()
    try:
        model = fit_idf(tf, min_df)
    finally:
        tf.unpersist()
    return model.transform(hashed_term_frequency(df.select(*keep, text), text, "tf")).select(*keep, "text_tfidf")


def vocabulary_size(df: DataFrame, min_df: int = DEFAULT_MIN_DF, text: str = "text") -> DataFrame:
    """One row: total ``tokens``, ``distinct_terms`` and ``terms_min_df``.

    One shuffle by term: per-row term counts are pre-aggregated into
    (term, occurrences, rows) before being counted."""
    per_term = (term_counts(df, (), text).groupBy("term")
                .agg(F.sum("count").alias("occ"), F.count(F.lit(1)).alias("rows")))
    return per_term.agg(
        F.coalesce(F.sum("occ"), F.lit(0)).cast("bigint").alias("tokens"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_terms"),
        F.count_if(F.col("rows") >= F.lit(min_df)).cast("bigint").alias("terms_min_df"))


def sparse_entries(df: DataFrame, vector: str, keep: tuple[str, ...] = ("review_id",),
                   index: str = "index", value: str = "value") -> DataFrame:
    """Long form (keep..., index, value) of every stored entry of a vector
    column, read from the vector's own storage (no densifying)."""
    s = F.unwrap_udt(vector)
    # Dense vectors carry no indices: positions 0..size-1.
    size = F.size(s.getField("values"))
    idx = F.when(s.getField("type") == 1,
                 F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
                 ).otherwise(s.getField("indices"))
    z = df.select(*keep, F.arrays_zip(idx.alias(index), s.getField("values").alias(value)).alias("_e"))
    return (z.select(*keep, F.inline_outer("_e")).where(F.col(index).isNotNull())
            .withColumn(index, F.col(index).cast("int")))


def log_ratio(n: int, d: int) -> float:
    """ln((n + 1) / (d + 1)) in plain Python, for small checks."""
    return math.log((n + 1.0) / (d + 1.0))
