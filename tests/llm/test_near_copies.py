"""Near copies against a comparison of all pairs, for ordinary and for crowded bands."""

import random
import re

import numpy as np
import pytest

from revsight.llm.near_copies import bands_needed, least_agreements, near_copies


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(texts):
    """The smallest number that each text reaches over pairs that are 80 % alike."""
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.fixture(scope="module")
def texts():
    """Chains of slightly changed texts, copies, unrelated texts and odd ones, all made up."""
    rng, out = random.Random(3), [None, "", " \n", "One", "one", "one two three", "One two  three", "Été one"]
    for _ in range(6):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.randint(20, 150))]
        for _ in range(25):
            out.append(" ".join(words))
            words = list(words)
            for _ in range(rng.randint(0, 2)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(500)}"
    out += [" ".join(f"y{rng.randrange(900)}" for _ in range(40)) for _ in range(40)]
    return out


@pytest.mark.parametrize("block_size", [512, 3])
def test_components_equal_a_comparison_of_all_pairs(spark, texts, block_size):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in near_copies(docs, block_size=block_size).collect()}
    assert [got[i]["component_id"] for i in range(len(texts))] == components(texts)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == [len(shingle_set(t)) for t in texts]


def test_repeated_and_missing_ids(spark):
    one, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    docs = spark.createDataFrame([
        (1, one, "x"), (1, one, "x"), (1, other, "x"), (2, one + " end", "x"), (3, other + " end", "x"), (None, one, "x")],
        "doc_id long, text string, content string")
    rows = sorted(((r["doc_id"], r["component_id"]) for r in near_copies(docs).collect()), key=str)
    assert rows == [(1, 1), (1, 1), (1, 1), (2, 1), (3, 1), (None, None)]
    assert near_copies(docs.limit(0)).collect() == []


def test_pruning_keeps_pairs_at_the_threshold():
    steps = least_agreements(60, 0.8, 1e-6)
    assert steps[0][0] == 0 and steps[-1][1] == 60
    drawn = np.random.RandomState(1).random((20_000, 60)) < 0.8
    for _, seen, least in steps:
        assert (drawn[:, :seen].sum(1) < least).mean() < 1e-3
    assert steps[-1][2] > 20  # and most pairs that are half alike are dropped
    assert (1 - 0.8 ** 3) ** bands_needed(0.8, 1e-6) <= 1e-6
