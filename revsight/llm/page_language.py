"""Language of web pages by Bayesian fusion of independent evidence.

Four kinds of evidence are combined for each page: how likely its visible text
is in each language (byte trigrams), the language that its markup declares,
and what is known of its address: the suffix, the registered domain and the
host. The address gives the prior. Language counts are aggregated for each
host, domain and suffix, and each level is smoothed towards the one above it,
so a host with few pages follows its domain and a new domain its suffix.

Markup can declare a language that the text model doesn't know. All such
languages share one more place among the candidates, whose text has every
trigram equally often: it wins where no known language explains the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, staged
from revsight.llm.wordhash import row_blocks, text_buffers

BUCKETS = 1 << 14
#: How many numbers of the text model are looked up at a time.
PIECE = 1 << 20
#: Markup that isn't text: scripts, styles, comments, tags and character references.
MARKUP = r"(?is)<script.*?</script>|<style.*?</style>|<!--.*?-->|<[^>]*>|&#?\w{1,8};"


def _trigrams(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges with the bucket of each byte trigram of their lower-cased texts and the trigrams' row offsets."""
    data, offsets = text_buffers(pc.utf8_lower(pc.fill_null(texts, "")))
    for lo, hi in row_blocks(offsets):
        buf = data[offsets[lo]:offsets[hi]].astype(np.uint32)
        first = offsets[lo:hi + 1] - offsets[lo]
        key = (buf[:-2] << 16 | buf[1:-1] << 8 | buf[2:]) if len(buf) > 2 else np.zeros(0, np.uint32)
        inside = np.ones(len(key), bool)
        for edge in first[1:-1]:  # trigrams don't cross texts
            inside[max(edge - 2, 0):edge] = False
        at = np.concatenate([[0], np.cumsum(inside)])
        yield lo, hi, (key[inside] * np.uint32(2654435761)) >> np.uint32(18), at[np.minimum(first, len(key))]


def summed_rows(table: np.ndarray, keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text the sum of the rows of ``table`` that its keys name. It takes
    pieces of ``PIECE`` numbers at a time, however long a text is."""
    sums = np.zeros((len(first) - 1, table.shape[1]))
    step = max(1, PIECE // table.shape[1])
    for lo in range(0, len(keys), step):
        part = table[keys[lo:lo + step]]
        start, end = np.clip(first[:-1] - lo, 0, len(part)), np.clip(first[1:] - lo, 0, len(part))
        own = np.flatnonzero(end > start)
        sums[own] += np.add.reduceat(part, start[own])
    return sums


def fit_text_model(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                   max_languages: int = 200) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of trigram buckets in each, counted
    over all documents with a language label. The ``max_languages`` most
    frequent ones are told apart, however few documents they have."""
    known = (docs.where(F.col(lang_col).isNotNull()).groupBy(F.lower(lang_col).alias("lang")).count()
             .orderBy(F.desc("count"), "lang").limit(max_languages).collect())
    languages = sorted(r["lang"] for r in known)
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            row_lang = np.array([number.get(x, -1) for x in batch.column("lang").to_pylist()])
            for lo, hi, buckets, first in _trigrams(batch.column("text")):
                langs = np.repeat(row_lang[lo:hi], np.diff(first))
                keep = langs >= 0
                totals += np.bincount(langs[keep] * BUCKETS + buckets[keep],
                                      minlength=totals.size).reshape(totals.shape)
        lang, bucket = np.nonzero(totals)
        yield pa.record_batch({"lang": lang, "bucket": bucket, "n": totals[lang, bucket]})

    rows = docs.select(F.lower(lang_col).alias("lang"), F.col(text_col).alias("text"))
    counts = (rows.mapInArrow(count, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
              .toArrow())  # at most max_languages * BUCKETS numbers
    table = np.full((len(languages), BUCKETS), 0.5)
    table[np.asarray(counts.column("lang")), np.asarray(counts.column("bucket"))] += np.asarray(counts.column("n"))
    return languages, np.log(table / table.sum(1, keepdims=True))


def _counts(places: int) -> list[Column]:
    return [F.sum((F.col("seen") == i).cast("double")) for i in range(places)]


def identify_languages(pages: DataFrame, languages: list[str], text_model: np.ndarray, *, id_col: str = "page_id",
                       url_col: str = "url", html_col: str = "html", smoothing: float = 5.0,
                       declared_trust: float = 0.85, text_weight: float = 0.2) -> DataFrame:
    """``page_id, host, declared, lang, probability`` for each row of ``pages``.

    ``smoothing``: pages' worth of belief that a level of the address takes
    from the level above. ``declared_trust``: share of declared languages
    that are right. ``text_weight`` discounts the text's log-likelihood,
    since neighbouring trigrams aren't independent. A page without text or
    markup (NULL or empty) gets its host's most frequent language; one whose
    address is NULL or has no host shares the counts of all such pages.
    A language that the text model doesn't know is given to pages that declare
    it, and to others of a host where it is the most frequent such language.
    Without any known language (no labelled documents) only markup and host
    count; pages of hosts that declare nothing get a NULL language and probability. Repeated
    rows are judged, and counted for their host, each on its own.
    """
    n = len(languages)
    # The last place is for languages that only markup names.
    model = np.ascontiguousarray(np.vstack([text_model, np.full((1, BUCKETS), -np.log(BUCKETS))]).T)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, n + 1))
            for lo, hi, buckets, first in _trigrams(batch.column("text")):
                found[lo:hi] = text_weight * summed_rows(model, buckets, first)
            found -= found.max(1, keepdims=True)
            evidence = pa.FixedSizeListArray.from_arrays(found.ravel(), n + 1).cast(pa.list_(pa.float64()))
            yield pa.record_batch([batch.column("page_id"), batch.column("host"), batch.column("declared"), evidence],
                                  ["page_id", "host", "declared", "evidence"])

    host = F.lower(F.regexp_extract(F.col(url_col), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.col(html_col), r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    rows = pages.select(F.col(id_col).alias("page_id"), F.coalesce(host, F.lit("")).alias("host"),
                        F.coalesce(declared, F.lit("")).alias("declared"),
                        F.regexp_replace(F.coalesce(html_col, F.lit("")), MARKUP, " ").alias("text"))
    kind = rows.schema["page_id"].dataType.simpleString()
    read = rows.mapInArrow(likelihood, f"page_id {kind}, host string, declared string, evidence array<double>")

    # Text and markup together say what a page looks like on its own; these votes make the priors.
    names = F.array(*map(F.lit, languages)).cast("array<string>")
    right, wrong = float(np.log(declared_trust)), float(np.log((1 - declared_trust) / max(n - 1, 1)))
    place = F.when(F.col("declared") != "", F.coalesce(F.nullif(F.array_position(names, F.col("declared")), F.lit(0)), F.lit(n + 1)))
    own = F.when(place.isNotNull(), F.transform(
        "evidence", lambda e, i: e + F.when(i + 1 == place, right).otherwise(wrong))).otherwise(F.col("evidence"))

    def candidates(logs: str, other: Column) -> Column:
        return F.when(other.isNotNull(), F.col(logs)).otherwise(F.slice(logs, 1, n))

    read = (read.withColumn("other", F.when(place == n + 1, F.col("declared"))).withColumn("own", own).drop("evidence")
            .withColumn("votes", candidates("own", F.col("other"))))
    read = staged(read.withColumn("seen", F.array_position("votes", F.array_max("votes")) - 1).drop("votes"), "page-evidence")

    others = (read.where(F.col("seen") == n).groupBy("host", "other").count()
              .groupBy("host").agg(F.max(F.struct("count", "other"))["other"].alias("host_other")))
    counts = (read.groupBy("host").agg(F.array(*_counts(n + 1)).alias("n_host"))
              .withColumn("domain", F.substring_index("host", ".", -2))
              .withColumn("suffix", F.substring_index("host", ".", -1)))

    def level(key: str, name: str) -> DataFrame:
        return counts.groupBy(F.col(key).alias("key")).agg(
            F.array(*[F.sum(F.get("n_host", F.lit(i))) for i in range(n + 1)]).alias(name))

    def smoothed(found: Column, above: Column) -> Column:
        total = F.aggregate(found, F.lit(0.0), lambda a, x: a + x) + smoothing
        return F.zip_with(found, above, lambda x, p: (x + smoothing * p) / total)

    everywhere = read.where("seen is not null").groupBy("seen").count().collect()  # one row for each place
    totals = np.ones(n + 1)
    for r in everywhere:
        totals[r["seen"]] += r["count"]
    overall = F.array(*[F.lit(float(x)) for x in totals / totals.sum()])
    suffixes = level("suffix", "n_suffix").select(F.col("key").alias("suffix"), smoothed(F.col("n_suffix"), overall).alias("p_suffix"))
    domains = level("domain", "n_domain").withColumnRenamed("key", "domain")
    priors = (counts.join(domains, "domain").join(suffixes, "suffix")
              .withColumn("p_domain", smoothed(F.col("n_domain"), F.col("p_suffix")))
              .join(others, "host", "left")
              .select("host", "host_other", smoothed(F.col("n_host"), F.col("p_domain")).alias("prior")))
    priors = staged(priors, "host-priors")  # apart from the counts, so that the join can split a host with many pages
    fused = (read.join(priors, "host", "left").withColumn("other", F.coalesce("other", "host_other"))
             .withColumn("fused", F.zip_with("own", "prior", lambda e, p: e + F.log(p)))
             .withColumn("fused", candidates("fused", F.col("other"))).withColumn("best", F.array_max("fused")))
    found = F.array_position("fused", F.col("best")).cast("int")
    return fused.select(
        "page_id", "host", "declared", F.when(found > n, F.col("other")).otherwise(F.get(names, found - 1)).alias("lang"),
        F.try_divide(F.lit(1.0), F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("best")))).alias("probability"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each web page. The text model is counted over the labelled documents."""
    return identify_languages(corpus_table(spark, root, "pages"), *fit_text_model(corpus_table(spark, root, "documents")))
