"""Input checks, the merged review table and error slices on small made-up rows."""

import random
from datetime import datetime
from revsight.plans.input_checks import REVIEW_RULES, USER_RULES, validate_inputs
from revsight.plans.refresh import merge_feed, merged_from_dump
from revsight.sources.dumps import load_dumps
from revsight.sources.schemas import REVIEW_FEED, REVIEWS, USERS
from tests.fixtures import review_row, user_row


def test_each_rule_finds_the_row_that_breaks_it(spark, workdir):
    good = review_row("r0", "u1", 5.0, 0, "fine")
    bad = {"author_missing": review_row("r1", None, 1.0, 0, "x"), "author_unknown": review_row("r2", "U1", 1.0, 0, "x"),
           "stars_invalid": review_row("r3", "u1", float("nan"), 0, "x"), "votes_invalid": review_row("r4", "u1", 1.0, None, "x"),
           "text_missing": review_row("r5", "u1", 1.0, 0, ""), "date_invalid": review_row("r6", "u1", 1.0, 0, "x", "2019-02-30 10:00:00")}
    again = [review_row("r7", "u1", 1.0, 0, "x")] * 2
    users = [user_row("u1", "2013-05-06 07:08:09", 1, 4.0), user_row("u2", "2013", 1, 4.0), user_row("u3", "2013-05-06", 1, 5.5),
             user_row("u4", "2013-05-06", 1, 1.0), user_row("u4", "2013-05-07", 1, 1.0)]
    report = validate_inputs(spark.createDataFrame([good, *bad.values(), *again], REVIEWS), spark.createDataFrame(users, USERS), workdir)
    failed = {(r["source"], r["rule"]): (r["rows"], r["failed"]) for r in report.collect()}
    assert failed == {**{("reviews", rule): (9, 2 if rule == "id_repeated" else 1) for rule in REVIEW_RULES},
                      **{("users", rule): (5, 2 if rule == "id_repeated" else 1) for rule in USER_RULES}}
    side = {r["review_id"]: r["broken"] for r in spark.read.parquet(f"{workdir}/reviews").collect()}
    assert side == {**{row[0]: [rule] for rule, row in bad.items()}, "r7": ["id_repeated"]}


def test_batches_in_any_order_or_twice_give_the_same_table(spark):
    rng = random.Random(6)
    dump = [review_row(f"r{rng.randrange(8)}", "u", 1.0, rng.randrange(9), f"old {i}", f"2019-01-0{rng.randint(1, 9)} 10:00:00") for i in range(12)]
    feed = [(i, datetime(2022, 1, rng.randint(1, 5)), f"r{rng.randrange(12)}", None, "b", 2.0, f"new {i}", "2022-01-01 00:00:00") for i in range(40)]
    base = merged_from_dump(spark.createDataFrame(dump, REVIEWS))

    def merged(*batches):
        table = base
        for batch in batches:
            table = merge_feed(table, spark.createDataFrame(batch, REVIEW_FEED))
        return {r["review_id"]: tuple(r) for r in table.collect()}

    once = merged(feed)
    assert once == merged(feed[25:], feed[:25], feed[10:30])
    votes = {}
    for row in sorted(dump, key=lambda r: (r[8], r[4])):
        votes[row[0]] = row[4]
    newest = {}
    for row in sorted(feed, key=lambda r: (r[1], r[0])):
        newest[row[2]] = row[0]
    assert {k: (r[4], r[-1]) for k, r in once.items()} == {k: (votes.get(k), newest.get(k)) for k in {*votes, *newest}}
    assert all(r[1] is None for k, r in once.items() if k in newest)  # a missing author isn't filled from older versions


def test_malformed_lines_are_set_aside(spark, workdir):
    good = ['{"review_id":"a","stars":"NaN","text":" line\\nfeed 🙂 ","other":1}', "{}", '  {"useful":3,"review_id":"b"}']
    bad = ['{"review_id":"c","te', '{"review_id":"d","useful":"many"}', "[1]", "null", "12"]
    with open(f"{workdir}/dump.json", "w", encoding="utf-8") as out:
        out.write("\n".join([good[0], *bad[:2], "", "  ", good[1], *bad[2:], good[2]]))
    report = load_dumps(spark, {"reviews": (f"{workdir}/dump.json", REVIEWS)}, f"{workdir}/loaded")
    assert [tuple(r) for r in report.collect()] == [("reviews", 3, 5)]
    table = spark.read.parquet(f"{workdir}/loaded/tables/reviews")
    rows = {r["review_id"]: r for r in table.collect()}
    assert table.columns == REVIEWS.names and set(rows) == {"a", "b", None}
    assert rows["a"]["stars"] != rows["a"]["stars"] and rows["a"]["text"] == " line\nfeed 🙂 " and rows["b"]["useful"] == 3
    kept = spark.read.parquet(f"{workdir}/loaded/quarantine/reviews").collect()
    assert sorted(r["line"] for r in kept) == sorted(bad) and all(r["file"].endswith("dump.json") for r in kept)
