"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import random

import pytest

from revsight.llm.conversation_repair import cheapest_edits, repair_conversations, repair_report

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(marks):
    """Cheapest edits by trying each one at each turn; the last role said is all that matters."""
    def better(options, last, cost, edits):
        if last not in options or (cost, edits) < options[last]:
            options[last] = (cost, edits)

    def insert(options):
        for _ in range(4):
            for last, (cost, edits) in list(options.items()):
                for role in set(FOLLOWS[last]) & set("ua"):
                    better(options, role, cost + 2, edits + "I")
        return options

    options = {"": (0, "")}
    for mark in marks:
        following = {}
        for last, (cost, edits) in insert(options).items():
            better(following, last, cost + 3, edits + "D")
            if mark != "-":
                cost += mark.isupper()
                if mark.lower() in FOLLOWS[last]:
                    better(following, mark.lower(), cost, edits + "K")
                for role in set(FOLLOWS[last]) & set("ua"):
                    better(following, role, cost + 2, edits + "R")
        options = following
    return min(insert(options)[last] for last in ("", "a") if last in options)


@pytest.mark.parametrize("uses", [2, 8, 10**6])
def test_edits_equal_a_plain_search(uses):
    rng = random.Random(uses)
    sequences = ["".join(rng.choice("-suaoSUAOuaua") for _ in range(rng.randint(0, 14))) for _ in range(600)]
    sequences += ["ua" * 3000 + "u", "s" * 500, ""]
    assert cheapest_edits(sequences, uses) == [plain_repair(s) for s in sequences]


def turns_of(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_repaired_turns(spark):
    turns = turns_of(spark, [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", "And then"),
        (2, None, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 2, "user", "Because."),
        (3, 1, "user", None), (3, 2, None, " \n"),
        (None, 1, "user", "Lost."), (4, 1, "tool", "Result.")])
    report, repaired = repair_conversations(turns)
    got = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (2, 0, 1, 1, 1, 6, "KKDD"), 2: (0, 0, 0, 0, 1, 2, "KKR"), 3: (0, 2, 0, 0, 1, 6, "DD"), 4: (0, 0, 0, 0, 0, 3, "D")}
    assert [tuple(r) for r in repaired.orderBy("conv_id", "position").collect()] == [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 2, "assistant", "Because.")]


def test_long_conversation_is_split_and_joined(spark):
    """One conversation over many partitions is repaired like a single string."""
    rng = random.Random(9)
    roles = [rng.choice(["user", "assistant"]) for _ in range(3000)]
    turns = turns_of(spark, [(7, i, role, f"Turn {i}.") for i, role in enumerate(roles)])
    row = repair_conversations(turns)[0].first()
    assert (row["cost"], row["audit"]) == plain_repair("".join(r[0] for r in roles))


def test_report_has_all_conversations(spark):
    turns = turns_of(spark, [(1, 1, "user", "Hi.")])
    ids = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    one, two = repair_report(turns, ids).orderBy("conv_id").collect()
    assert one["audit"] == "KI"
    assert tuple(two)[:8] == (2, 0, 0, 0, 0, 0, 0, "") and two["repaired_sha256"].startswith("e3b0c442")
    assert repair_report(turns.limit(0), ids.limit(0)).collect() == []
