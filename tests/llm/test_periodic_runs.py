"""Periodic runs against a search through all periods, and texts at the edges."""

import hashlib
import random

import numpy as np

from revsight.llm.periodic_runs import collapse_runs, find_runs, run_report


def all_runs(words, min_words):
    """Start, length and smallest period of each run, by comparing words at every distance."""
    smallest = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(min_words, 3 * period):
                smallest.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in smallest.items())


def random_words(rng):
    n, kinds = rng.randint(1, 80), rng.choice([1, 2, 3, 5])
    words = [rng.randrange(kinds) for _ in range(n)]
    start, period = rng.randrange(n), rng.randint(1, 9)
    return words[:start] + [words[start + i % period] if start + i % period < n else 0 for i in range(n - start)]


def test_runs_equal_a_search_through_all_periods():
    rng = random.Random(5)
    for _ in range(400):
        texts = [random_words(rng) for _ in range(rng.randint(1, 3))]
        min_words = rng.choice([6, 12, 24])
        codes = np.array([10 * r + w for r, words in enumerate(texts) for w in words])
        row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        expected, before = [], 0
        for words in texts:
            expected += [(s + before, n, p) for s, n, p in all_runs(words, min_words)]
            before += len(words)
        assert find_runs(codes, row, min_words) == sorted(expected)


def test_collapsed_texts(spark):
    pattern = "one two three "
    docs = spark.createDataFrame([
        (1, "start\n" + pattern * 10 + "end"), (2, pattern * 2), (3, None), (4, ""), (5, " \t\n"),
        (6, "la " * 50_000 + "fin"), (6, "la " * 50_000 + "fin"), (7, "a b " * 30)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in collapse_runs(docs.withColumn("runs", docs["doc_id"])).collect()}
    assert got[1]["collapsed"] == "start one two three end"
    assert [tuple(r) for r in got[1]["runs"]] == [(1, 30, 3)]
    assert got[2]["collapsed"] == "one two three one two three"
    assert all(got[i]["collapsed"] == "" and got[i]["n_words"] == 0 and not got[i]["runs"] for i in (3, 4, 5))
    assert got[6]["collapsed"] == "la fin" and tuple(got[6]["runs"][0]) == (0, 50_000, 1)
    assert got[7]["collapsed"] == "a b"  # only ASCII white space separates words
    assert collapse_runs(docs.limit(0)).collect() == []


def test_report_names_the_strongest_run(spark):
    # Both runs repeat eight times; the earlier one counts.
    words = [f"a{i}" for i in range(4)] * 8 + ["x"] + [f"b{i}" for i in range(3)] * 8
    docs = spark.createDataFrame([(1, " ".join(words)), (2, None)], "doc_id long, text string")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 0, 32, 4, 8000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,32,4\n33,24,3\n").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(second) == (2, 0, None, None, None, None, empty, empty)
