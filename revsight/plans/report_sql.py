"""Reference SQL (DuckDB dialect) stating the exact result of report jobs.

Each constant is one query over views named after the raw tables
(``reviews``, ``users``, ``predictions``, ``review_feed``); tests run it in
DuckDB and compare with the Spark job. Repetitive column lists are spelled
out by small templates below, so every constant is plain SQL text.
"""

# --- shared fragments --------------------------------------------------------

# Present value of a double column: NULL when NULL or NaN.
def _present(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


_USEFULNESS = ("CASE WHEN {v} IS NULL THEN 'Useful' WHEN {v} <= 1 THEN 'Not useful' "
               "WHEN {v} >= 5 THEN 'Very useful' ELSE 'Useful' END")
_WORDS = "CAST(length({t}) - length(replace({t}, ' ', '')) + 1 AS INTEGER)"
_DATE = "TRY_CAST(regexp_extract({s}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})([ T]|$)', 1) AS DATE)"
_AGE = "CAST(year(" + _DATE + ") - 1970 AS INTEGER)"
_CUT = "'[ \\t\\n\\x0B\\f\\r]'"
_TRIMMED = "regexp_replace(lower(text), '[ \\t\\n\\x0B\\f\\r]+$', '')"
_TOKENS = (f"CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] "
           f"WHEN {_TRIMMED} = '' THEN []::VARCHAR[] "
           f"ELSE regexp_split_to_array({_TRIMMED}, {_CUT}) END")
_U = "CAST(('0x' || substr(md5('{purpose}:42:' || review_id), 1, 8)) AS BIGINT) / 4294967296e0"

_R = (f"SELECT review_id, user_id, stars, useful AS useful_votes, funny, cool, text, "
      f"CAST(length(text) AS INTEGER) AS text_length, {_WORDS.format(t='text')} AS text_words, "
      f"{_USEFULNESS.format(v='useful')} AS usefulness FROM reviews")

_J = (f"SELECT r.review_id, r.user_id, r.stars, r.useful AS useful_votes, r.text, r.date AS raw_date, "
      f"u.user_id IS NOT NULL AS matched, u.review_count AS user_review_count, u.useful AS user_useful, "
      f"u.funny AS user_funny, u.cool AS user_cool, u.yelping_since AS user_yelping_since, "
      f"u.elite AS user_elite, u.fans AS user_fans, u.average_stars AS user_average_stars, "
      f"u.compliment_cool AS user_compliment_cool, u.compliment_cute AS user_compliment_cute, "
      f"u.compliment_list AS user_compliment_list, {_AGE.format(s='u.yelping_since')} AS user_age, "
      f"CAST(length(r.text) AS INTEGER) AS text_length, {_WORDS.format(t='r.text')} AS text_words, "
      f"{_USEFULNESS.format(v='r.useful')} AS usefulness "
      f"FROM reviews r LEFT JOIN users u ON r.user_id = u.user_id")

_JOINED_NUMERIC = ["stars", "useful_votes", "user_review_count", "user_useful", "user_funny",
                   "user_cool", "user_fans", "user_average_stars", "user_compliment_cool",
                   "user_compliment_cute", "user_compliment_list", "user_age",
                   "text_length", "text_words"]
_REVIEW_NUMERIC = ["stars", "useful_votes", "funny", "cool", "text_length", "text_words"]
_DOUBLES = {"stars", "user_average_stars", "average_stars"}


def _val(col: str) -> str:
    c = f"CAST({col} AS DOUBLE)"
    return _present(c) if col in _DOUBLES else c


def _pearson(x: str, y: str) -> str:
    return (f"CASE WHEN regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 THEN "
            f"regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


def _correlation(source: str, cols: list[str], target: str, zero: bool) -> str:
    def v(c):
        return f"coalesce({_val(c)}, 0)" if zero else _val(c)
    parts = [f"SELECT '{c}' AS \"column\", {_pearson(v(c), v(target))} AS r FROM ({source})" for c in cols]
    return " UNION ALL ".join(parts)


def _summary(source: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(
            f"SELECT '{c}' AS \"column\", CAST(count(*) AS BIGINT) AS count, avg(v) AS mean, "
            f"stddev_samp(v) AS stddev, min(v) AS min, "
            f"min(v) FILTER (WHERE rn >= ceil(0.25 * n)) AS q1, "
            f"min(v) FILTER (WHERE rn >= ceil(0.5 * n)) AS median, "
            f"min(v) FILTER (WHERE rn >= ceil(0.75 * n)) AS q3, max(v) AS max FROM ("
            f"SELECT v, row_number() OVER (ORDER BY v) AS rn, count(*) OVER () AS n FROM ("
            f"SELECT {_val(c)} AS v FROM ({source})) WHERE v IS NOT NULL)")
    return " UNION ALL ".join(parts)


def _histogram(source: str, col: str, n: int) -> str:
    v = _val(col)
    return (
        f"WITH v AS (SELECT {v} AS v FROM ({source})), "
        f"m AS (SELECT min(v) AS lo, max(v) AS hi FROM v WHERE v IS NOT NULL), "
        f"k AS (SELECT lo, hi, CASE WHEN lo = hi THEN 1 ELSE {n} END AS nb FROM m WHERE lo IS NOT NULL), "
        f"g AS (SELECT b AS bin, lo, hi, nb FROM k, range(1, nb + 1) t(b)), "
        f"c AS (SELECT CASE WHEN k.lo = k.hi THEN 1 ELSE "
        f"least(CAST(floor((v.v - k.lo) * k.nb / (k.hi - k.lo)) AS INTEGER) + 1, k.nb) END AS bin, "
        f"count(*) AS f FROM v, k WHERE v.v IS NOT NULL GROUP BY 1) "
        f"SELECT '{col}' AS \"column\", CAST(g.bin AS INTEGER) AS bin, "
        f"g.lo + (g.bin - 1) * (g.hi - g.lo) / g.nb AS lower, "
        f"CASE WHEN g.bin = g.nb THEN g.hi ELSE g.lo + g.bin * (g.hi - g.lo) / g.nb END AS upper, "
        f"CAST(trunc(g.lo + (g.bin - 1) * (g.hi - g.lo) / g.nb) AS BIGINT) AS label, "
        f"CAST(coalesce(c.f, 0) AS BIGINT) AS frequency FROM g LEFT JOIN c ON g.bin = c.bin")


def _box(source: str, col: str) -> str:
    v = _val(col)
    return (
        f"SELECT '{col}' AS \"column\", CAST(count(x.v) AS BIGINT) AS n, any_value(q.q1) AS q1, "
        f"any_value(q.med) AS median, any_value(q.q3) AS q3, "
        f"min(x.v) FILTER (WHERE x.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker, "
        f"max(x.v) FILTER (WHERE x.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker, "
        f"CAST(count(*) FILTER (WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) "
        f"AS BIGINT) AS outliers FROM (SELECT {v} AS v FROM ({source})) x, "
        f"(SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 "
        f"FROM (SELECT {v} AS v FROM ({source}))) q WHERE x.v IS NOT NULL")


_PRED = ("SELECT model, review_id, label, CAST(coalesce(prediction, "
         "list_position(scores, list_max(scores)) - 1) AS INTEGER) AS predicted FROM predictions")
_CLASS_SCORES = (
    f"WITH p AS ({_PRED}), q AS (SELECT * FROM p WHERE predicted IS NOT NULL), "
    f"cls AS (SELECT model, label AS c FROM q UNION SELECT model, predicted FROM q), "
    f"s AS (SELECT cls.model, cls.c, "
    f"count(*) FILTER (WHERE q.label = cls.c AND q.predicted = cls.c) AS tp, "
    f"count(*) FILTER (WHERE q.label <> cls.c AND q.predicted = cls.c) AS fp, "
    f"count(*) FILTER (WHERE q.label = cls.c AND q.predicted <> cls.c) AS fn, "
    f"count(*) FILTER (WHERE q.label = cls.c) AS support, count(*) AS rows "
    f"FROM cls JOIN q ON q.model = cls.model GROUP BY cls.model, cls.c), "
    f"f AS (SELECT model, c, tp, support, rows, "
    f"coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall, "
    f"coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1 FROM s)")

# --- queries -----------------------------------------------------------------

CLASS_COUNTS_SQL = (f"SELECT {_USEFULNESS.format(v='useful')} AS usefulness, "
                    f"CAST(count(*) AS BIGINT) AS reviews FROM reviews GROUP BY 1")

USEFULNESS_LABELS_SQL = (f"SELECT review_id, useful AS useful_votes, "
                         f"{_USEFULNESS.format(v='useful')} AS usefulness FROM reviews")

ENCODE_LABELS_SQL = (f"SELECT review_id, usefulness, CAST(CASE usefulness WHEN 'Not useful' THEN 0 "
                     f"WHEN 'Useful' THEN 1 ELSE 2 END AS INTEGER) AS label FROM "
                     f"(SELECT review_id, {_USEFULNESS.format(v='useful')} AS usefulness FROM reviews)")

TEXT_STATS_SQL = (f"SELECT review_id, CAST(length(text) AS INTEGER) AS text_length, "
                  f"{_WORDS.format(t='text')} AS text_words FROM reviews")

USER_AGE_SQL = (f"SELECT user_id, {_DATE.format(s='yelping_since')} AS signup_date, "
                f"{_AGE.format(s='yelping_since')} AS user_age FROM users")

USEFULNESS_SLICE_SQL = (
    f"SELECT usefulness, CAST(count(*) AS BIGINT) AS reviews, "
    f"CAST(count(*) FILTER (WHERE matched) AS BIGINT) AS with_user, "
    f"avg(text_length) AS mean_text_length, avg(user_age) AS mean_user_age, "
    f"CAST(sum(text_length) AS BIGINT) AS sum_text_length, CAST(sum(user_age) AS BIGINT) AS sum_user_age "
    f"FROM ({_J}) GROUP BY usefulness")

ENRICH_REVIEWS_SQL = (
    f"SELECT user_id, stars, useful_votes, text, {_DATE.format(s='raw_date')} AS date, review_id, "
    f"user_review_count, user_useful, user_funny, user_cool, user_yelping_since, user_elite, user_fans, "
    f"user_average_stars, user_compliment_cool, user_compliment_cute, user_compliment_list FROM ({_J})")

MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {_val(c)} IS NULL) AS BIGINT) AS missing, "
    f"CAST(count(*) AS BIGINT) AS rows FROM ({_J})" for c in _JOINED_NUMERIC)

MISSING_ROWS_SQL = (f"SELECT review_id, user_id, matched, user_yelping_since FROM ({_J}) "
                    f"WHERE user_age IS NULL")

TARGET_CORRELATION_SQL = _correlation(_J, _JOINED_NUMERIC, "useful_votes", True)

TEXT_CORRELATION_SQL = _correlation(_R, _REVIEW_NUMERIC, "useful_votes", True)

TOP_CORRELATED_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY r DESC, \"column\") AS INTEGER) AS rank, \"column\", r "
    f"FROM ({TARGET_CORRELATION_SQL}) WHERE \"column\" <> 'useful_votes' AND r IS NOT NULL "
    f"ORDER BY r DESC, \"column\" LIMIT 4")

_COMPLIMENTS = [f"compliment_{c}" for c in ("hot", "more", "profile", "cute", "list", "note", "plain",
                                            "cool", "funny", "writer", "photos")]
COMPLIMENT_CORRELATION_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_pearson(f'CAST({a} AS DOUBLE)', f'CAST({b} AS DOUBLE)')} AS r, "
    f"CAST(regr_count(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) AS BIGINT) AS rows FROM users"
    for a in _COMPLIMENTS for b in _COMPLIMENTS)

REVIEW_SUMMARY_SQL = _summary(_R, _REVIEW_NUMERIC)

_USER_NUMERIC = ["review_count", "useful", "funny", "cool", "fans", "average_stars"] + [
    f"compliment_{c}" for c in ("hot", "more", "profile", "cute", "list", "note", "plain", "cool",
                                "funny", "writer", "photos")]
USER_SUMMARY_SQL = _summary("SELECT * FROM users", _USER_NUMERIC)

VOTES_HISTOGRAM_SQL = _histogram(_R, "useful_votes", 20)

TEXT_SIZE_HISTOGRAMS_SQL = (f"SELECT * FROM ({_histogram(_R, 'text_length', 20)}) UNION ALL "
                            f"SELECT * FROM ({_histogram(_R, 'text_words', 20)})")

USER_AGE_HISTOGRAM_SQL = _histogram(_J, "user_age", 10)

BOX_STATS_SQL = " UNION ALL ".join(_box(_R, c) for c in ("useful_votes", "text_length", "text_words"))

CLASS_MEANS_SQL = " UNION ALL ".join(
    f"SELECT usefulness, '{c}' AS \"column\", avg({_val(c)}) AS mean, "
    f"CAST(count({_val(c)}) AS BIGINT) AS present FROM ({_R}) GROUP BY usefulness"
    for c in _REVIEW_NUMERIC)

ARGMAX_PREDICTION_SQL = ("SELECT model, review_id, CAST(list_position(scores, list_max(scores)) - 1 "
                         "AS INTEGER) AS predicted FROM predictions WHERE list_max(scores) IS NOT NULL")

MACRO_F1_SQL = (_CLASS_SCORES + " SELECT model, avg(f1) AS macro_f1, CAST(any_value(rows) AS BIGINT) "
                "AS rows FROM f GROUP BY model")

CLASSIFICATION_REPORT_SQL = (
    _CLASS_SCORES + " SELECT model, CAST(c AS VARCHAR) AS class, precision, recall, f1, "
    "CAST(support AS BIGINT) AS support FROM f UNION ALL "
    "SELECT model, 'accuracy', NULL, NULL, sum(tp) / any_value(rows), CAST(any_value(rows) AS BIGINT) "
    "FROM f GROUP BY model UNION ALL "
    "SELECT model, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(any_value(rows) AS BIGINT) "
    "FROM f GROUP BY model UNION ALL "
    "SELECT model, 'weighted avg', sum(precision * support) / sum(support), "
    "sum(recall * support) / sum(support), sum(f1 * support) / sum(support), "
    "CAST(any_value(rows) AS BIGINT) FROM f GROUP BY model")

CONFUSION_MATRIX_SQL = (
    f"WITH q AS (SELECT * FROM ({_PRED}) WHERE predicted IS NOT NULL), "
    f"g AS (SELECT m.model, l.c AS label, p.c AS predicted FROM (SELECT DISTINCT model FROM q) m, "
    f"range(0, 3) l(c), range(0, 3) p(c)), "
    f"n AS (SELECT g.model, CAST(g.label AS INTEGER) AS label, CAST(g.predicted AS INTEGER) AS predicted, "
    f"CAST(count(q.review_id) AS BIGINT) AS count FROM g LEFT JOIN q ON q.model = g.model "
    f"AND q.label = g.label AND q.predicted = g.predicted GROUP BY 1, 2, 3) "
    f"SELECT model, label, predicted, count, "
    f"count / nullif(sum(count) OVER (PARTITION BY model, predicted), 0) AS share FROM n")

MODEL_LEADERBOARD_SQL = (
    f"WITH m AS ({MACRO_F1_SQL}) SELECT model, macro_f1, "
    f"CAST(row_number() OVER (ORDER BY macro_f1 DESC, CASE model WHEN 'linear_svm' THEN 0 "
    f"WHEN 'naive_bayes' THEN 1 WHEN 'boosted_trees' THEN 2 WHEN 'transformer' THEN 3 ELSE 4 END, "
    f"model) AS INTEGER) AS rank, row_number() OVER (ORDER BY macro_f1 DESC, CASE model "
    f"WHEN 'linear_svm' THEN 0 WHEN 'naive_bayes' THEN 1 WHEN 'boosted_trees' THEN 2 "
    f"WHEN 'transformer' THEN 3 ELSE 4 END, model) = 1 AS best FROM m")

SPLIT_TRAIN_TEST_SQL = (f"SELECT review_id, CASE WHEN {_U.format(purpose='split')} < 0.95 "
                        f"THEN 'train' ELSE 'test' END AS split FROM reviews")

SAMPLE_REVIEWS_SQL = f"SELECT * FROM reviews WHERE {_U.format(purpose='sample')} < 0.1"

TOKENIZE_REVIEWS_SQL = f"SELECT review_id, {_TOKENS} AS tokens FROM reviews"

TERM_COUNTS_SQL = (
    f"SELECT review_id, term, CAST(count(*) AS BIGINT) AS count FROM ("
    f"SELECT rid, review_id, unnest(tokens) AS term FROM ("
    f"SELECT row_number() OVER () AS rid, review_id, {_TOKENS} AS tokens FROM reviews)) "
    f"GROUP BY rid, review_id, term")

_DOC_FREQ = (f"SELECT term, count(*) AS doc_freq FROM (SELECT unnest(list_distinct(tokens)) AS term FROM "
             f"(SELECT {_TOKENS} AS tokens FROM reviews)) GROUP BY term")

TERM_DOCUMENT_FREQUENCY_SQL = (
    f"SELECT term, CAST(doc_freq AS BIGINT) AS doc_freq, "
    f"ln(((SELECT count(*) FROM reviews) + 1.0) / (doc_freq + 1.0)) AS idf "
    f"FROM ({_DOC_FREQ}) WHERE doc_freq >= 80")

TFIDF_TERMS_SQL = (
    f"SELECT t.review_id, t.term, t.count, t.count * v.idf AS tfidf FROM ({TERM_COUNTS_SQL}) t "
    f"JOIN ({TERM_DOCUMENT_FREQUENCY_SQL}) v ON t.term = v.term")

VOCABULARY_SIZE_SQL = (
    f"SELECT (SELECT CAST(coalesce(sum(len({_TOKENS})), 0) AS BIGINT) FROM reviews) AS tokens, "
    f"CAST(count(*) AS BIGINT) AS distinct_terms, "
    f"CAST(count(*) FILTER (WHERE doc_freq >= 80) AS BIGINT) AS terms_min_df FROM ({_DOC_FREQ})")

IMPUTE_FIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg(v) AS mean, CAST(count(v) AS BIGINT) AS present, "
    f"{'avg(v)' if c == 'user_average_stars' else 'trunc(avg(v))'} AS fill FROM (SELECT {expr} AS v FROM ({_J}))"
    for c, expr in [("stars", "CASE WHEN isnan(stars) THEN NULL ELSE trunc(stars) END"),
                    ("user_age", "user_age"), ("user_review_count", "user_review_count"),
                    ("user_cool", "user_cool"), ("user_funny", "user_funny"), ("user_fans", "user_fans"),
                    ("user_average_stars", _present("user_average_stars")),
                    ("user_compliment_cool", "user_compliment_cool"),
                    ("user_compliment_cute", "user_compliment_cute"),
                    ("user_compliment_list", "user_compliment_list")])

LATEST_FEED_REVIEWS_SQL = (
    "SELECT review_id, seq, received_at, user_id, business_id, stars, text, date, versions FROM ("
    "SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY received_at DESC, seq DESC) AS rn, "
    "CAST(count(*) OVER (PARTITION BY review_id) AS BIGINT) AS versions FROM review_feed) WHERE rn = 1")
