"""Repair of damaged conversations by the cheapest sequence of edits.

A whole conversation reads ``(system? (user assistant)+)?``.  Its turns can be kept, given another role or deleted, and
missing turns inserted, each at a price.  What has been read so far is one of four states (nothing, system, user,
assistant), so the cheapest edits follow from four costs per turn.

The edits themselves are found by *divide and conquer*: costs from the front and from the back meet in the
middle of the conversation, the best state to cross there is fixed, and both halves are solved alike.  So
memory holds one letter per turn and two sets of four costs, never a table of all turns.

Of equally cheap repairs the one whose audit comes first in ASCII order is taken.  The audit has one letter per edit: D(elete),
I(nsert), K(eep) or R(erole).  Each turn read ends in D, K or R, so no audit up to the middle is the beginning of
another, and the four states' best audits stay comparable by rank alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

RENAME, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
ROLES = {"s": "system", "u": "user", "a": "assistant"}

# States are named by the last role; "" is the beginning.  An assistant may follow a user, a user all others.
STATES = ["", "s", "u", "a"]
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
END = "."

# What is wrong with a turn: nothing, it breaks off, or it must go.
SOUND, BREAKS_OFF, MUST_GO = range(3)
WHITE_SPACE = " \t\n\x0b\f\r"

# A step is (state reached, cost, audit letters).
Step = tuple[int, int, str]


def _steps(state: str, role: str, fault: int) -> list[Step]:
    """Cheapest ways from a state past one turn, or past the end of the conversation."""
    found: dict[str, tuple[int, str]] = {}
    for inserted in range(3):  # a third insertion would only lead back to a state reached before
        options = []
        if role != END:
            options.append((state, DELETE, "D"))
            if fault != MUST_GO:
                extra = CUT_OFF if fault == BREAKS_OFF else 0
                options.append((NEXT[state], RENAME + extra, "R"))
                if role == NEXT[state] or (role == "s" and state == ""):
                    options.append((role, extra, "K"))
        elif state in ("", "a"):
            options.append(("", 0, ""))
        for reached, price, letter in options:
            way = (INSERT * inserted + price, "I" * inserted + letter)
            found[reached] = min(found.get(reached, way), way)
        state = NEXT[state]
    return [(STATES.index(reached), *way) for reached, way in found.items()]


# Turns are bytes: the place of the role's initial in INITIALS, times three, plus the fault.
INITIALS = "?sua" + END
STEPS = [[_steps(state, role, fault) for state in STATES] for role in INITIALS for fault in range(3)]
LAST = bytes([3 * INITIALS.index(END)])
UNREACHED = float("inf")


def _forward(turns: bytes, start: int) -> tuple[list[float], list[int]]:
    """For every state, the cost of reaching it past ``turns`` and the rank of its best audit."""
    costs, ranks = [UNREACHED] * 4, [0] * 4
    costs[start] = 0
    for turn in turns:
        best: dict[int, tuple[float, int, str]] = {}
        for state, steps in enumerate(STEPS[turn]):
            if costs[state] < UNREACHED:
                for reached, price, letters in steps:
                    way = (costs[state] + price, ranks[state], letters)
                    best[reached] = min(best.get(reached, way), way)
        order = sorted({way[1:] for way in best.values()})
        costs, ranks = [UNREACHED] * 4, [0] * 4
        for reached, way in best.items():
            costs[reached], ranks[reached] = way[0], order.index(way[1:])
    return costs, ranks


def _backward(turns: bytes, end: int) -> list[float]:
    """For every state, the cost of going on from it past ``turns`` to state ``end``."""
    costs = [UNREACHED] * 4
    costs[end] = 0
    for turn in reversed(turns):
        costs = [min((price + costs[reached] for reached, price, _ in steps), default=UNREACHED) for steps in STEPS[turn]]
    return costs


def _cheapest(turns: bytes, start: int, end: int) -> Iterator[str]:
    """Audit letters of every turn, for the best way from state ``start`` to ``end``."""
    if len(turns) == 1:
        yield min((price, letters) for reached, price, letters in STEPS[turns[0]][start] if reached == end)[1]
        return
    middle = len(turns) // 2
    costs, ranks = _forward(turns[:middle], start)
    rest = _backward(turns[middle:], end)
    crossing = min(range(4), key=lambda state: (costs[state] + rest[state], ranks[state]))
    yield from _cheapest(turns[:middle], start, crossing)
    yield from _cheapest(turns[middle:], crossing, end)


def cheapest_edits(turns: bytes) -> Iterator[tuple[str, str | None, int | None]]:
    """(edit, new role, turn) in order.

    The role is null for kept and deleted turns; the turn, counted from 0, is null for inserted ones.
    """
    state = ""
    for turn, letters in enumerate(_cheapest(turns + LAST, 0, 0)):
        for letter in letters:
            if letter == "K":
                state = INITIALS[turns[turn] // 3]
            elif letter != "D":
                state = NEXT[state]
            yield letter, ROLES[state] if letter in "IR" else None, None if letter == "I" else turn


def _tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 10_000):
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*some), schema.types)]
        yield pa.RecordBatch.from_arrays(arrays, schema=schema)


def _by_conversation(rows: DataFrame, order: str) -> DataFrame:
    """Whole conversations in order, one after another in each partition."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", order)


def _schema(like: DataFrame, columns: str) -> StructType:
    """``conv_id`` with its type in ``like``, then ``columns``."""
    return StructType([like.schema["conv_id"], *StructType.fromDDL(columns).fields])


def inspect_turns(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in the conversation, its ``fault`` and whether it may follow the turn before it.

    Faults are ``blank`` (no text but white space), ``duplicate`` (role and text seen earlier) and ``truncated`` (not
    ending in . ! or ?); the first that applies counts.  Turns are put in order by ``turn``, nulls first,
    then by role and text.  Rows without role and text hold no turn and have no place.
    """
    order = Window.partitionBy("conv_id").orderBy("absent", F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    end = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITE_SPACE))
    fault = (
        F.when(F.col("absent"), None)
        .when(end == "", "blank")
        .when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated")
    )
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    rows = turns.select("conv_id", "turn", "role", "text", (F.col("role").isNull() & F.col("text").isNull()).alias("absent"))
    rows = rows.withColumn("initial", initial)
    rows = rows.withColumns(
        {
            "place": F.row_number().over(order) - 1,
            "pair": F.concat(F.lag("initial").over(order), "initial"),
            "new_turn": ~F.col("turn").eqNullSafe(F.lag("turn").over(order)) & F.col("turn").isNotNull(),
        }
    )
    return rows.select(
        "conv_id",
        F.when(~F.col("absent"), F.col("place")).alias("place"),
        "turn",
        "role",
        "text",
        "initial",
        fault.alias("fault"),
        "new_turn",
        (~F.col("absent") & ~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
    )


def repair_edits(inspected: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation: (conv_id, step, edit, new_role, place)."""
    schema = _schema(inspected, "step long, edit string, new_role string, place int")
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_tuples(batches), key=lambda row: row[0])
        edits = (
            (conversation, step, *edit)
            for conversation, rows in conversations
            for step, edit in enumerate(cheapest_edits(bytes(code for _, _, code in rows)))
        )
        yield from _batches(edits, arrow_schema)

    role = F.greatest(F.locate("s", F.col("initial")), 2 * F.locate("u", F.col("initial")), 3 * F.locate("a", F.col("initial")))
    fault = F.when(F.col("fault") == "truncated", BREAKS_OFF).when(F.col("fault").isNotNull(), MUST_GO).otherwise(SOUND)
    codes = inspected.where("place is not null").select("conv_id", "place", (3 * role + fault).alias("code"))
    return _by_conversation(codes, "place").mapInArrow(run, schema)


def repair_turns(inspected: DataFrame) -> DataFrame:
    """Every edit with the turn it leaves: (conv_id, step, edit, cost, role, text); role and text are null after deletion."""
    turns = inspected.where("place is not null").select(
        F.col("conv_id").alias("of"), F.col("place").alias("at"), F.col("role").alias("old_role"), "text", "fault"
    )
    edits = repair_edits(inspected)
    both = edits.join(turns, edits["conv_id"].eqNullSafe(turns["of"]) & (edits["place"] == turns["at"]), "left")
    deleted = F.col("edit") == "D"
    prices = F.when(deleted, DELETE).when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", RENAME).otherwise(0)
    cut_off = F.when(~deleted & (F.col("fault") == "truncated"), CUT_OFF).otherwise(0)
    return both.select(
        "conv_id",
        "step",
        "edit",
        (prices + cut_off).alias("cost"),
        F.when(~deleted, F.coalesce("new_role", "old_role")).alias("role"),
        F.when(~deleted, F.coalesce("text", F.lit(""))).alias("text"),
    )


def _digests(repaired: DataFrame) -> DataFrame:
    """Per conversation: cost, audit, and the SHA-256 of its repaired ``role:text`` lines."""
    schema = _schema(repaired, "cost long, audit string, repaired_sha256 string")
    arrow_schema = to_arrow_schema(schema)

    def digest(conversation: object, rows: Iterable[tuple]) -> tuple:
        cost, audit, text, between = 0, [], sha256(), ""
        for _, _, edit, price, role, said in rows:
            cost += price
            audit.append(edit)
            if edit != "D":
                text.update(f"{between}{role}:{said}".encode())
                between = "\n"
        return conversation, cost, "".join(audit), text.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_tuples(batches), key=lambda row: row[0])
        yield from _batches((digest(*conversation) for conversation in conversations), arrow_schema)

    return _by_conversation(repaired, "step").mapInArrow(run, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for every conversation in ``turns(conv_id, turn, role, text)``: its faults, and its repair.

    Returns conv_id, gaps (turn numbers missing between the smallest and the largest), blank, duplicate, truncated,
    illegal (turns that may not follow the one before), cost, audit and repaired_sha256.  A row
    without role and text only names its conversation; one with no other rows has an empty repair.  Nulls in one of
    role and text count as empty, repeated rows as duplicates; null ids are one conversation.  Texts pass through
    one after another, so a conversation may be longer than memory, but for a letter per turn.
    """
    inspected = save_and_reload(inspect_turns(turns), f"{work_dir(turns.sparkSession, 'repair')}/turns")
    faults = inspected.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")),
        F.count_if("illegal").alias("illegal"),
    )
    digests = _digests(repair_turns(inspected)).withColumnRenamed("conv_id", "of")
    return faults.join(digests, faults["conv_id"].eqNullSafe(digests["of"]), "left").select(
        *faults.columns,
        F.coalesce("cost", F.lit(0)).cast("long").alias("cost"),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"),
    )
