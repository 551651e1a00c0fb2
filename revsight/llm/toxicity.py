"""Toxic passages found as maximum-scoring segments of token log-odds.

Training counts the toxic and other labelled documents that have each token: a
word, or a stem of some words (their first bytes, so that inflected and
compound forms count together). A token's log-odds under an informative
Dirichlet prior (its share of both classes together) are its score. A word
takes the score of its clearest token; words without a clear lean cost a
little, so the score of ordinary text drifts downwards. A linear-time scan then finds all
maximal segments of a document. Their scores are set against the scores that
ordinary text of the same length reaches by chance (extreme-value statistics
for segment scores), the surplus of all significant segments is summed, and a
logistic curve turns the sum into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.tables import corpus_table, in_holdout, labelled_sample, staged
from revsight.llm.wordhash import PUNCTUATION, Words, hash_words, row_blocks, shingles, text_buffers

STEM_BYTES = (4, 5, 6, 7, 8)
PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


@dataclass
class ToxicityModel:
    """Sorted hashes of the tokens that lean clearly, their scores and how clear
    these are, the score of words without such a token, and the calibration of
    segment and document scores."""

    tokens: np.ndarray
    scores: np.ndarray
    clarity: np.ndarray
    other: float
    rate: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    intercept: float = 0.0

    def word_scores(self, words: Words) -> np.ndarray:
        scores, clearest = np.full(len(words.hash), self.other), np.zeros(len(words.hash))
        if len(self.tokens):
            for hashes in (words.hash, *map(words.stems, STEM_BYTES)):
                at = np.minimum(np.searchsorted(self.tokens, hashes), len(self.tokens) - 1)
                found = np.flatnonzero(self.tokens[at] == hashes)
                found = found[self.clarity[at[found]] > clearest[found]]
                scores[found], clearest[found] = self.scores[at[found]], self.clarity[at[found]]
        return scores

    def surplus(self, score: float, n_words: int) -> float:
        """By how much a segment beats the best one expected in ordinary text, in nats."""
        return self.rate * score - self.log_k - float(np.log(max(n_words, 1)))

    def probability(self, surplus: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * surplus, -30, 30)))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a sequence, in one
    pass: a segment can't grow or shrink without losing score."""
    after = np.cumsum(scores)
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last segment with a lower start
    for p in np.flatnonzero(scores > 0).tolist():
        start, high = p, float(after[p])
        low = high - float(scores[p])
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low, before = found[j][0], found[j][2], found[j][4]
            del found[j:]
            j = before
        found.append((start, p + 1, low, high, j))
    return [(s, e, high - low) for s, e, low, high, _ in found]


def _word_blocks(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Row ranges of a column with their lower-cased words."""
    data, offsets = text_buffers(pc.utf8_lower(pc.fill_null(texts, "")))
    for lo, hi in row_blocks(offsets):
        yield lo, hi, hash_words(data, offsets[lo:hi + 1], PUNCTUATION)


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the smallest hash of their four-word shingles, which near copies mostly share."""
    for batch in batches:
        lead = np.zeros(batch.num_rows, np.uint64)
        for lo, hi, words in _word_blocks(batch.column("text")):
            values, first = shingles(words, 4)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                lead[lo + full] = np.minimum.reduceat(values, first[full])
        yield pa.record_batch({"lead": lead.view(np.int64), "text": batch.column("text"), "label": batch.column("label")})


def _fold_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
    """Fold, labels and texts of the rows of each fold."""
    for batch in batches:
        fold = np.asarray(batch.column("fold"))
        for f in np.unique(fold).tolist():
            rows = batch.filter(pa.array(fold == f))
            yield f, np.asarray(rows.column("label").to_numpy(zero_copy_only=False)), rows.column("text")


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each fold and class have each token."""
    for fold, label, texts in _fold_blocks(batches):
        for lo, hi, words in _word_blocks(texts):
            long = [(words.stems(n), words.end - words.start > n) for n in STEM_BYTES]
            tokens = np.concatenate([words.hash, *(h[more] for h, more in long)])
            rows = np.concatenate([words.row, *(words.row[more] for _, more in long)])
            order = np.lexsort((rows, tokens))
            tokens, rows = tokens[order], rows[order]
            once = np.ones(len(tokens), bool)
            once[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
            unique, inverse = np.unique(tokens[once], return_inverse=True)
            toxic = label[lo:hi][rows[once]] == 1
            yes = np.bincount(inverse[toxic], minlength=len(unique))
            yield pa.record_batch({"fold": pa.array([fold] * len(unique), pa.int32()), "token": unique.view(np.int64), "yes": yes,
                                   "no": np.bincount(inverse, minlength=len(unique)) - yes})


def word_log_odds(yes: np.ndarray, no: np.ndarray, prior_weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of tokens between two classes under a Dirichlet prior of
    ``prior_weight`` pseudo-counts shared out by overall frequency, and their z-scores."""
    prior = prior_weight * (yes + no) / max((yes + no).sum(), 1)
    a, b = yes + prior, no + prior
    odds = np.log(a / (a.sum() - a + 1e-9)) - np.log(b / (b.sum() - b + 1e-9))
    return odds, odds / np.sqrt(1 / a + 1 / b)


def _token_model(tokens: np.ndarray, yes: np.ndarray, no: np.ndarray, prior_share: float, min_z: float,
                 other_cost: float) -> ToxicityModel:
    """The clear ones of the sorted ``tokens``, not yet calibrated."""
    seen = yes + no > 0
    tokens, yes, no = tokens[seen], yes[seen], no[seen]
    odds, z = word_log_odds(yes, no, prior_share * (yes + no).sum())
    keep = np.flatnonzero(np.abs(z) >= min_z)
    return ToxicityModel(tokens[keep], odds[keep], np.abs(z)[keep], -other_cost)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", max_training_docs: int = 40_000,
                 prior_share: float = 0.05, min_z: float = 4.0, other_cost: float = 0.05, folds: int = 5) -> ToxicityModel:
    """Learn from at most ``max_training_docs`` labelled documents outside the
    holdout. Only tokens that are ``min_z`` standard errors more or less
    frequent in toxic texts are kept, so the model's size is bounded too. The prior weighs
    ``prior_share`` as much as all tokens of the sample.

    Tokens look clearer in the texts that they were learned from than in new ones. So the chance
    level and the curve are fitted on scores that each text gets from tokens of the other
    ``folds``. Copies and most near copies count as one text, or words of a text with many copies would
    look like signs of its class. Without labels of both classes the model calls nothing toxic."""
    sample = staged(labelled_sample(docs, labels, label, max_training_docs).mapInArrow(_leads, "lead long, text string, label int")
                    .groupBy("lead").agg(F.min(F.struct("text", "label")).alias("one"))
                    .select(F.pmod(F.xxhash64("lead"), F.lit(folds)).cast("int").alias("fold"), "one.text", "one.label"), "labelled-texts")
    counts = (sample.mapInArrow(_class_counts, "fold int, token long, yes long, no long")
              .groupBy("fold", "token").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).toArrow())  # tokens of the bounded sample
    tokens, place = np.unique(np.asarray(counts.column("token")).view(np.uint64), return_inverse=True)
    fold = np.asarray(counts.column("fold"))
    by_fold = np.zeros((2, folds, len(tokens)))
    for k, column in enumerate(("yes", "no")):
        by_fold[k, fold, place] = np.asarray(counts.column(column))
    yes, no = by_fold.sum(1)
    if not yes.sum() or not no.sum():
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), np.zeros(0), -other_cost, intercept=-5.0, slope=0.0)
    model = _token_model(tokens, yes, no, prior_share, min_z, other_cost)
    others = [_token_model(tokens, yes - by_fold[0, f], no - by_fold[1, f], prior_share, min_z, other_cost) for f in range(folds)]

    def calm_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, _, texts in _fold_blocks(batches):
            for _, _, words in _word_blocks(texts):
                values, n = np.unique(others[fold].word_scores(words), return_counts=True)
                yield pa.record_batch({"score": values, "n": n})

    # Chance scores: the rate solves E[exp(rate * score)] = 1 over words of documents that aren't toxic.
    calm = (sample.where("label = 0").mapInArrow(calm_scores, "score double, n long")
            .groupBy("score").agg(F.sum("n").alias("n")).toArrow())  # a row for each token of the models at most
    score, share = np.asarray(calm.column("score")), np.asarray(calm.column("n")).astype(float)
    share /= max(share.sum(), 1)
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * score, 500))).sum() < 1 else (low, middle)
    model.rate = max(low, 1e-3)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, label, texts in _fold_blocks(batches):
            rows = [(n, [s for _, _, s in segments]) for n, segments in score_texts(others[fold], texts)]
            yield pa.record_batch({"n": pa.array([n for n, _ in rows], pa.int64()), "label": pa.array(label, pa.int32()),
                                   "scores": pa.array([s for _, s in rows], pa.list_(pa.float64()))})

    held = sample.mapInArrow(best, "n long, label int, scores array<double>").toArrow().to_pylist()
    calm = [model.rate * max(r["scores"]) - np.log(r["n"]) for r in held if not r["label"] and len(r["scores"])]
    # The mean of the extreme-value distribution lies Euler's constant above its mode.
    model.log_k = float(np.mean(calm) - 0.5772) if calm else 0.0
    x = np.array([sum(max(0.0, model.surplus(s, r["n"])) for s in r["scores"]) for r in held])
    model.intercept, model.slope = _logistic_fit(x, np.array([r["label"] for r in held], float))
    return model


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton steps with a slight ridge."""
    design, beta = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (y - p) - 1e-3 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def score_texts(model: ToxicityModel, texts: pa.Array) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """For each text its number of words and its maximal segments (start word, end word, score)."""
    for lo, hi, words in _word_blocks(texts):
        scores = model.word_scores(words)
        promising = np.zeros(hi - lo, bool)
        promising[words.row[scores > 0]] = True
        for r in range(hi - lo):
            a, b = int(words.first[r]), int(words.first[r + 1])
            yield b - a, maximal_segments(scores[a:b]) if promising[r] else []


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (probability that the text is toxic) and
    ``passages``: start and end word and score of each significant toxic
    passage. One row for each row of ``docs``; NULL and empty texts have no
    passage and get the lowest score."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            surplus, passages = np.zeros(batch.num_rows), []
            for row, (n, segments) in enumerate(score_texts(model, batch.column("text"))):
                found = [(s, e, v, over) for s, e, v in segments if (over := model.surplus(v, n)) > 0]
                surplus[row] = sum(over for *_, over in found)
                passages.append([{"start": s, "end": e, "score": v} for s, e, v, _ in found])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": model.probability(surplus),
                                   "passages": pa.array(passages, PASSAGES)})

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double, passages array<struct<start:bigint,end:bigint,score:double>>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document of the corpus is toxic, and where."""
    docs, labels = corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", in_holdout(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
