"""Quality rules judged together with the record of the host.

Every document is tested by its own text statistics. Hosts are then judged by
how often their documents fail: the failure rates of all hosts give an
empirical beta prior (method of moments), each host's rate is shrunk towards
it, so that a host with few documents is not condemned by one of them, and the
verdict on the host is joined back to its documents.

All steps are DataFrame expressions. Words are runs of characters other than
ASCII white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, staged

WINDOW_WORDS = 8


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and hand it to ``body``."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more
    in the text. Windows are compared by 64-bit hash."""
    def covered(found: Column) -> Column:
        # Start positions ascend; each adds the words that the one before it left uncovered.
        steps = F.transform(found, lambda p, i: F.when(i == 0, WINDOW_WORDS).otherwise(
            F.least(F.lit(WINDOW_WORDS), p - F.get(found, i - 1))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def repeated(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(pairs, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"])),
            lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(starts, covered))

    windows = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    return F.when(F.size(words) <= WINDOW_WORDS, F.lit(0)).otherwise(_let(windows, repeated)).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of word, symbol, repeated-line and repeated-word counts of a text."""
    blank = r"[ \t-\r]+"
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^ \t-\r]"))

    def stats(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"))

    return _let(F.filter(F.split(text, blank), lambda w: w != ""), stats)


def judge_documents(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source", min_words: int = 20, max_repeat_percent: int = 30,
                    max_host_rate: float = 0.7) -> DataFrame:
    """Statistics and verdict for each row of ``docs``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of the words inside repeated windows.
    ``host_rate``: the host's shrunk failure rate. ``kept`` is false for
    documents that fail and for all documents of hosts whose shrunk rate is
    above ``max_host_rate``.

    A NULL or empty text has no words and fails. NULL is a host of its own.
    Rows with a repeated id are judged row by row; other columns are ignored.
    An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    judged = staged(
        docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).cast("string").alias("host"),
                    text_statistics(text).alias("s"))
        .select("doc_id", "host", "s.*")
        .withColumn("base_failed", (F.col("n_words") < min_words)
                    | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))), "quality")
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("host_docs"),
                                       F.sum(F.col("base_failed").cast("long")).alias("host_failed"))
    rate = F.col("host_failed") / F.col("host_docs")
    # Moments over hosts: the spread beyond what counting alone explains gives the prior's weight.
    found = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance"),
                      F.avg(1 / F.col("host_docs")).alias("inverse")).first()
    mean = found["mean"] or 0.0
    binomial = mean * (1 - mean)
    spread = max((found["variance"] or 0.0) - binomial * (found["inverse"] or 0.0), 1e-6)
    weight = min(max(binomial / spread - 1, 1.0), 1000.0)
    rates = hosts.select(F.col("host").alias("judged_host"),
                         ((F.col("host_failed") + mean * weight) / (F.col("host_docs") + weight)).alias("host_rate"))
    return (judged.join(rates, F.col("host").eqNullSafe(F.col("judged_host")), "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("host_rate") <= max_host_rate))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "host", "host_rate"))


def document_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents of the corpus pass the quality rules, with their statistics."""
    return judge_documents(corpus_table(spark, root, "documents"))
