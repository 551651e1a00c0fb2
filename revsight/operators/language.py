"""Language detection, language filter and per-language counts.

The default detector is a stop-word vote written in native expressions: the
text (line feeds read as spaces) is cut into lower-case letter runs, and each
candidate language scores the number of its distinct stop words that occur.
The best score wins, ties go to the earlier language in the candidate list. A
text with no hit gets the language of its script, if it has one that mainly one
language uses, and else 'und'. The stop-word lists are the ones Spark ships
with ``StopWordsRemover``; nothing leaves the JVM and no shuffle is needed.

:func:`train_detector` is the trainable alternative: character trigrams and
words hashed into a vector and a multinomial naive Bayes model fitted on
hand-labelled texts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer,
                                StopWordsRemover, StringIndexer)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.functions.hashing import uniform
from revsight.functions.text import flatten_lines
from revsight.operators.sampling import SEED, sample_fraction

# Candidate languages: ISO 639-1 code and the name of Spark's stop-word list.
LANGUAGES = {"en": "english", "es": "spanish", "fr": "french", "de": "german",
             "it": "italian", "pt": "portuguese", "nl": "dutch", "sv": "swedish",
             "da": "danish", "no": "norwegian", "fi": "finnish", "hu": "hungarian",
             "tr": "turkish", "ru": "russian"}
# Language of texts in a script; Japanese comes before Chinese, since it uses Han characters, too.
SCRIPTS = {"Hiragana": "ja", "Katakana": "ja", "Hangul": "ko", "Han": "zh", "Cyrillic": "ru",
           "Greek": "el", "Arabic": "ar", "Hebrew": "he", "Thai": "th", "Devanagari": "hi"}
UNDETERMINED = "und"

_LETTER_RUNS = "[^\\p{L}\\p{M}]+"


def stop_words(languages: dict[str, str] | None = None) -> dict[str, list[str]]:
    """Stop words per language code, as shipped with Spark."""
    languages = languages or LANGUAGES
    return {code: sorted({w.lower() for w in StopWordsRemover.loadDefaultStopWords(name)})
            for code, name in languages.items()}


def words(text: Column | str) -> Column:
    """Distinct lower-case letter runs of a text, line feeds read as spaces."""
    t = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.split(F.lower(flatten_lines(t)), _LETTER_RUNS))


def _vote(w: Column, lists: dict[str, list[str]]) -> Column:
    """Struct (hits, order, code) of the best-scoring language for a word array."""
    scored = [F.struct(F.size(F.array_intersect(w, F.array(*[F.lit(x) for x in lists[c]]))).alias("hits"),
                       F.lit(-i).alias("order"), F.lit(c).alias("code"))
              for i, c in enumerate(lists)]
    return F.greatest(*scored) if len(scored) > 1 else scored[0]


def _bind(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once: the value is bound as a
    lambda variable, so optimiser rewrites (such as pushing a filter on the
    result below a projection) cannot duplicate its computation."""
    return F.element_at(F.transform(F.array(value), body), 1)


def script_language(text: Column) -> Column:
    """Language of the first script in ``SCRIPTS`` that has two letters in a row in the text, or 'und'."""
    return F.coalesce(*[F.when(text.rlike(f"\\p{{Is{script}}}{{2}}"), F.lit(code)) for script, code in SCRIPTS.items()],
                      F.lit(UNDETERMINED))


def detect_language(text: Column | str, lists: dict[str, list[str]] | None = None) -> Column:
    """Language code of a text by stop-word vote, or by script when no stop word
    of any candidate occurs; 'und' when neither decides (NULL and empty texts
    included). The text is split once per row."""
    lists = lists or stop_words()
    t = F.col(text) if isinstance(text, str) else text
    code = _bind(words(t), lambda w: _bind(
        _vote(w, lists), lambda b: F.when(b["hits"] == 0, script_language(t)).otherwise(b["code"])))
    return F.when(t.isNull(), F.lit(UNDETERMINED)).otherwise(code)


def with_language(df: DataFrame, text: str = "text", out: str = "lang",
                  lists: dict[str, list[str]] | None = None) -> DataFrame:
    """Adds the detected language code."""
    return df.withColumn(out, detect_language(text, lists))


def filter_language(df: DataFrame, language: str = "en", sample_rate: float = 1.0,
                    text: str = "text", key: str = "review_id", seed: int = SEED) -> DataFrame:
    """Rows whose detected language is ``language``, after an optional
    seeded Bernoulli sample (the cheap filter runs first)."""
    sampled = sample_fraction(df, sample_rate, key, seed) if sample_rate < 1.0 else df
    cols = sampled.columns
    return with_language(sampled, text, "_lang").where(F.col("_lang") == F.lit(language)).select(*cols)


def language_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """(lang, reviews): rows per detected language, largest first."""
    return (with_language(df.select(text), text, "lang").groupBy("lang")
            .agg(F.count(F.lit(1)).alias("reviews"))
            .orderBy(F.desc("reviews"), "lang"))


# --- trainable detector --------------------------------------------------

def _padded_text(text: Column) -> Column:
    """Lower-case text with whitespace runs folded to one space, padded with
    a space on both sides so word edges form their own trigrams."""
    t = F.regexp_replace(F.lower(flatten_lines(text)), "\\s+", " ")
    return F.concat(F.lit(" "), F.coalesce(t, F.lit("")), F.lit(" "))


def detector_pipeline(label: str = "lang", smoothing: float = 0.1) -> Pipeline:
    """Characters -> trigrams, plus words, hashed -> multinomial naive Bayes.
    Every stage is a JVM transformer, so scoring never leaves the JVM."""
    return Pipeline(stages=[
        StringIndexer(inputCol=label, outputCol="_lang_idx", handleInvalid="error"),
        RegexTokenizer(inputCol="_padded", outputCol="_chars", pattern="", gaps=True,
                       minTokenLength=1, toLowercase=False),
        NGram(n=3, inputCol="_chars", outputCol="_trigrams"),
        RegexTokenizer(inputCol="_padded", outputCol="_words", pattern="\\s+", gaps=True,
                       minTokenLength=1, toLowercase=False),
        SQLTransformer(statement="SELECT *, concat(_trigrams, _words) AS _grams FROM __THIS__"),
        HashingTF(inputCol="_grams", outputCol="_grams_tf", numFeatures=1 << 18),
        NaiveBayes(featuresCol="_grams_tf", labelCol="_lang_idx", smoothing=smoothing,
                   modelType="multinomial", predictionCol="_lang_pred",
                   rawPredictionCol="_lang_raw", probabilityCol="_lang_prob"),
    ])


_SCRATCH = ["_padded", "_chars", "_trigrams", "_words", "_grams", "_grams_tf",
            "_lang_pred", "_lang_raw", "_lang_prob"]


def train_detector(labelled: DataFrame, text: str = "text", label: str = "lang") -> PipelineModel:
    """Fit the trigram naive Bayes detector on (text, lang) rows."""
    rows = labelled.select(_padded_text(F.col(text)).alias("_padded"), label)
    return detector_pipeline(label).fit(rows)


def apply_detector(model: PipelineModel, df: DataFrame, text: str = "text",
                   out: str = "lang") -> DataFrame:
    """Label every row of ``df`` with the fitted detector."""
    indexer = model.stages[0]
    padded = df.withColumn("_padded", _padded_text(F.col(text)))
    # Skip the label indexer: unlabelled rows carry no label column.
    scored = PipelineModel(model.stages[1:]).transform(padded)
    to_code = IndexToString(inputCol="_lang_pred", outputCol=out, labels=indexer.labels)
    return to_code.transform(scored).drop(*_SCRATCH)


def train_language_detector(reviews: DataFrame, labels: DataFrame, held_out_share: float = 0.2,
                            seed: int = SEED) -> DataFrame:
    """Fit on labelled reviews except a held-out share of labelled review_ids
    and label every review: (review_id, lang, held_out)."""
    lab = labels.select("review_id", F.col("lang").alias("_label")).dropDuplicates(["review_id"])
    held = uniform("review_id", "langholdout", seed) < F.lit(held_out_share)
    train_ids = lab.where(~held)
    train_rows = reviews.join(train_ids, "review_id", "inner").select("text", F.col("_label").alias("lang"))
    model = train_detector(train_rows)
    marked = reviews.join(lab.where(held).select("review_id", F.lit(True).alias("held_out")),
                          "review_id", "left")
    scored = apply_detector(model, marked)
    return scored.select("review_id", "lang", F.coalesce("held_out", F.lit(False)).alias("held_out"))
