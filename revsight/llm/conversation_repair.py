"""Repair of conversation structure at the least cost.

A sound conversation may begin with a system turn and then alternates between
user and assistant, who has the last word. Faulty ones are mended by edits: keep
a turn, give it the other role, delete it, or insert an empty one. Blank turns and
duplicates must go, and a turn that breaks off costs a little if it stays.

What an edit does depends only on which turn may follow, so a stretch of turns is
described by a small matrix: the least cost, and the edits that reach it, from each
state to each other one. Matrices of neighbouring stretches are combined by
(min, +) products. Conversations are written as strings with a mark for each turn,
and only different strings are solved. Pairs of symbols that occur often are replaced by a
new symbol again and again (Re-Pair); each such rule gets its matrix once, from those of its two parts, and
all conversations that contain it share the matrix. Edits are ropes, pairs of the ropes of
both parts, which are only written out where costs are equal and at the end.

The marks of a conversation, a byte for each turn, meet in one task, as its edits are one value.
Its texts pass through one task in order of turns and are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsight.llm.tables import staged

#: What may follow: anything at the start, a user after the system, an assistant after a user, a user or the end.
START, AFTER_SYSTEM, AFTER_USER, COMPLETE = range(4)
SAID_BY_USER = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, COMPLETE: AFTER_USER}
SAID_BY_ASSISTANT = {AFTER_USER: COMPLETE}
KEPT = {"s": {START: AFTER_SYSTEM}, "u": SAID_BY_USER, "a": SAID_BY_ASSISTANT, "o": {}}
ANY_ROLE = SAID_BY_USER | SAID_BY_ASSISTANT

CHANGE_ROLE, DELETE, INSERT, BROKEN_OFF = 2, 3, 2, 1
#: ASCII white space.
BLANKS = " \t\n\x0b\x0c\r"

Rope = str | tuple
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def written_out(rope: Rope) -> str:
    parts, waiting = [], [rope]
    while waiting:
        rope = waiting.pop()
        if isinstance(rope, str):
            parts.append(rope)
        else:
            waiting += (rope[1], rope[0])
    return "".join(parts)


def keep_better(best: dict, key, cost: int, rope: Rope) -> None:
    """Keep the cheaper edits under ``key``; of equally cheap ones those that come first as text."""
    known = best.get(key)
    if known is None or cost < known[0] or cost == known[0] and written_out(rope) < written_out(known[1]):
        best[key] = (cost, rope)


def product(one: Matrix, other: Matrix) -> Matrix:
    """The matrix of two stretches, one after the other."""
    best: Matrix = {}
    for (start, middle), (cost, rope) in one.items():
        for (begin, end), (more, rest) in other.items():
            if begin == middle:
                keep_better(best, (start, end), cost + more, (rope, rest) if rope and rest else rope or rest)
    return best


def _insertions() -> Matrix:
    """Up to two inserted turns; more never pay."""
    single = {(state, state): (0, "") for state in range(4)} | {(a, b): (INSERT, "I") for a, b in ANY_ROLE.items()}
    return product(single, single)


def _one_turn(mark: str) -> Matrix:
    best: Matrix = {(state, state): (DELETE, "D") for state in range(4)}
    if mark != "-":
        extra = BROKEN_OFF if mark.isupper() else 0
        for a, b in ANY_ROLE.items():
            keep_better(best, (a, b), CHANGE_ROLE + extra, "R")
        for a, b in KEPT[mark.lower()].items():
            keep_better(best, (a, b), extra, "K")
    return product(INSERTED, best)


INSERTED = _insertions()
#: The role initial of a turn (o: another one), in capitals if it breaks off; a turn that must go is a dash.
MARKS = "-suaoSUAO"
TURNS = [_one_turn(mark) for mark in MARKS]


def pair_rules(symbols: np.ndarray, uses: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol as long as a pair occurs ``uses``
    times. Symbols below 0 separate sequences. Returns what is left, and both parts of each new symbol."""
    rules: list[tuple[int, int]] = []
    while len(symbols) > 1:
        pairs = symbols[:-1] << 32 | symbols[1:]
        inside = (symbols[:-1] >= 0) & (symbols[1:] >= 0)
        values, counts = np.unique(pairs[inside], return_counts=True)
        if not len(counts) or counts.max() < uses:
            break
        pair = values[counts.argmax()]
        at = np.flatnonzero((pairs == pair) & inside)
        # Of overlapping occurrences (a, a, a) every second one counts.
        begin = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - begin) % 2 == 0]
        if len(at) < uses:
            break
        symbols = symbols.copy()
        symbols[at] = len(MARKS) + len(rules)
        symbols = np.delete(symbols, at + 1)
        rules.append((int(pair >> 32), int(pair & 0xFFFFFFFF)))
    return symbols, rules


def cheapest_edits(sequences: list[str], uses: int = 8) -> list[tuple[int, str]]:
    """Cost and edits of each sequence of marks."""
    codes = {mark: k for k, mark in enumerate(MARKS)}
    symbols, rules = pair_rules(np.array([c for s in sequences for c in (*(codes[m] for m in s), -1)], np.int64), uses)
    matrices = list(TURNS)
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    solved, states = [], {START: (0, "")}
    for symbol in symbols.tolist():
        following: dict = {}
        for (a, b), (cost, rope) in (matrices[symbol] if symbol >= 0 else INSERTED).items():
            if a in states:
                keep_better(following, b, states[a][0] + cost, (states[a][1], rope))
        states = following
        if symbol < 0:
            best: dict = {}
            for end in (START, COMPLETE):
                if end in states:
                    keep_better(best, None, *states[end])
            solved.append((best[None][0], written_out(best[None][1])))
            states = {START: (0, "")}
    return solved


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = batch.column("marks").to_pylist()
        solved = cheapest_edits(marks)
        yield pa.record_batch({"marks": marks, "cost": pa.array([c for c, _ in solved], pa.int64()),
                               "audit": pa.array([a for _, a in solved], pa.string())})


def _join_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Roles and marks of the turns of each conversation in this partition, as strings."""
    part, current, roles, marks = TaskContext.get().partitionId(), None, [], []

    def piece(found: list) -> pa.RecordBatch:
        columns = list(zip(*found)) or [()] * 3
        return pa.record_batch({"conv_id": pa.array(columns[0], kind), "part": pa.array([part] * len(found), pa.int32()),
                                "roles": pa.array(columns[1], pa.string()), "marks": pa.array(columns[2], pa.string())})

    kind = pa.int64()
    for batch in batches:
        kind, found = batch.column("conv_id").type, []
        for conv_id, role, mark, copies in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "mark", "copies"))):
            if conv_id != current:
                if roles:
                    found.append((current, "".join(roles), "".join(marks)))
                current, roles, marks = conv_id, [], []
            roles.append(role * copies)
            marks.append(mark + "-" * (copies - 1))
        yield piece(found)
    if roles:
        yield piece([(current, "".join(roles), "".join(marks))])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns in order. Of each conversation first a row with its edits comes, then its turns."""
    current, edits, at, state, position = None, "", 0, START, 0
    names = {AFTER_USER: "user", COMPLETE: "assistant"}
    for batch in batches:
        out: list[tuple] = []

        def say(role: str | None, text: str) -> None:
            nonlocal state, position
            if role is None:
                state = ANY_ROLE[state]
                role = names[state]
            else:
                state = KEPT[role[0]][state]
            out.append((current, position, role, text))
            position += 1

        for conv_id, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "role", "text"))):
            if not is_turn:
                current, edits, at, state, position = conv_id, text, 0, START, 0
            while edits[at:at + 1] == "I":
                say(None, "")
                at += 1
            if is_turn:
                if edits[at] != "D":
                    say(role if edits[at] == "K" else None, text)
                at += 1
                while edits[at:at + 1] == "I":
                    say(None, "")
                    at += 1
        columns = list(zip(*out)) or [()] * 4
        yield pa.record_batch({"conv_id": pa.array(columns[0], batch.column("conv_id").type), "position": pa.array(columns[1], pa.int64()),
                               "role": pa.array(columns[2], pa.string()), "text": pa.array(columns[3], pa.string())})


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with their ``place`` in the conversation; ``key`` tells contents apart and orders turns of one number."""
    return turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce(F.col("turn").cast("long"), F.lit(-1 << 63)).alias("place"),
        F.xxhash64("role", "text").alias("key"), "role", "text")


def _initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise("o")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mend ``turns`` (``conv_id, turn, role, text``). Returns two tables.

    The first has a row for each conversation: ``gaps`` in its turn numbers, its
    ``blank``, ``duplicate`` (role and text were there before) and ``truncated`` (no ``.``, ``!`` or ``?`` at the end)
    turns, each counted under the first fault that it has, ``illegal`` changes of role, and the ``cost`` and
    ``audit`` of its repair: K(eep), R(ole), D(elete) and I(nsert) in order.
    The second has the repaired turns ``conv_id, position, role, text``; those of a conversation
    stand together and in order.

    Turns are ordered by number, those without one first; turns with equal numbers follow in an order that
    depends on their contents only. NULL and white-space texts are blank; a missing role is one that
    can't be kept. Turns without a ``conv_id`` are left out. Other columns are ignored."""
    rows = _ordered(turns)
    trimmed = F.rtrim("text", F.lit(BLANKS))
    blank = F.coalesce(trimmed == "", F.lit(True))
    marked = staged(rows.select("conv_id", "turn", "place", "key", _initial(F.col("role")).alias("role"), blank.alias("blank"),
                                (~F.substring(trimmed, -1, 1).isin(".", "!", "?")).alias("open"))
                    .groupBy("conv_id", "turn", "place", "key", "role", "blank", "open").agg(F.count(F.lit(1)).cast("int").alias("copies")), "turns")
    first = marked.groupBy("conv_id", "key").agg(F.min("place").alias("first_place"))
    again = F.col("place") > F.col("first_place")
    faults = staged(marked.join(first, ["conv_id", "key"]).select(
        "conv_id", "turn", "place", "key", "role", "copies", "blank", again.alias("again"), (F.col("open") & ~again & ~F.col("blank")).alias("open")), "turns")

    mark = F.when(F.col("blank") | F.col("again"), "-").when(F.col("open"), F.upper("role")).otherwise(F.col("role"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    # Ranges split a conversation with many turns over tasks.
    pieces = (faults.select("conv_id", "place", "key", "role", "copies", mark.alias("mark"))
              .repartitionByRange("conv_id", "place", "key").sortWithinPartitions("conv_id", "place", "key")
              .mapInArrow(_join_marks, f"conv_id {kind}, part int, roles string, marks string"))
    strings = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "roles", "marks"))).alias("pieces"))
    strings = staged(strings.select("conv_id", F.array_join("pieces.roles", "").alias("roles"), F.array_join("pieces.marks", "").alias("marks")), "turns")
    solved = staged(strings.select("marks").distinct().mapInArrow(_solve, "marks string, cost long, audit string"), "edits")

    counts = faults.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("blank"), 0).otherwise(F.col("copies") - (~F.col("again")).cast("int"))).alias("duplicate"),
        F.count_if("open").alias("truncated"))
    legal = F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    report = staged(strings.join(solved, "marks").join(counts, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", (F.length("roles") - 1 - legal).cast("long").alias("illegal"), "cost", "audit"), "edits")

    edits = report.select("conv_id", F.lit(False).alias("is_turn"), F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("key"),
                          F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    repaired = (edits.unionAll(rows.select("conv_id", F.lit(True), "place", "key", "role", "text"))
                .repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "place", "key")
                .mapInArrow(_apply_edits, f"conv_id {kind}, position long, role string, text string"))
    return report, repaired


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, kind = None, None, pa.int64()
    for batch in batches:
        kind, done = batch.column("conv_id").type, []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if digest is None or conv_id != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
        yield pa.record_batch({"conv_id": pa.array([c for c, _ in done], kind), "repaired_sha256": pa.array([d for _, d in done], pa.string())})
    if digest is not None:
        yield pa.record_batch({"conv_id": pa.array([current], kind), "repaired_sha256": pa.array([digest.hexdigest()])})


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of each repaired
    conversation (``role:text`` lines), for all ids in the only column of
    ``conversations``. Those without turns have no faults and are empty."""
    report, repaired = repair_conversations(turns)
    kind = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired.mapInArrow(_digests, f"conv_id {kind}, repaired_sha256 string")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return (conversations.toDF("conv_id").distinct().join(report, "conv_id", "left").join(digests, "conv_id", "left")
            .select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")))
