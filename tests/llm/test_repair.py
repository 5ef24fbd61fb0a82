"""Repaired conversations against trying all edits."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

from wordbond.llm.repair import cheapest_edits, repair_report

SPACE = " \t\n\x0b\f\r"


def best_audit(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, int | None]]]:
    """Search of all edits by cost, then audit.  Turns are (role initial, fault)."""
    queue = [(0, "", 0, "", ())]
    done = set()
    while True:
        cost, audit, at, roles, out = heapq.heappop(queue)
        if (at, roles) in done:
            continue
        done.add((at, roles))
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        options = [(3, "I", 0, r, ((r, None),)) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            extra = 3 * (fault == "truncated")
            options.append((4, "D", 1, "", ()))
            if fault not in ("blank", "duplicate"):
                if role:
                    options.append((extra, "K", 1, role, ((role, at),)))
                options += [(3 + extra, "R", 1, r, ((r, at),)) for r in "ua"]
        for price, letter, read, role, row in options:
            if re.fullmatch("(s?(ua)*u?)?", roles + role) and len(roles) <= 2 * len(turns) + 2:
                heapq.heappush(queue, (cost + price, audit + letter, at + read, roles + role, out + row))


def expected(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] or ""))
    seen, faults = set(), []
    for _, role, text in rows:
        end = (text or "").rstrip(SPACE)
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = [(role or "")[:1] for _, role, _ in rows]
    numbers = {n for n, _, _ in rows if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit, out = best_audit(list(zip(initials, faults)))
    names = {"s": "system", "u": "user", "a": "assistant"}
    lines = [f"{names[role]}:{rows[at][2] if at is not None else ''}" for role, at in out]
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def test_conversations_are_repaired_like_by_full_search(spark):
    # Made-up turns with every kind of damage.
    rng = random.Random(2)
    texts = ["Yes.", "No!", "Why?", "it breaks off", "", " \n", "End. \n", "é", None]
    roles = ["user"] * 6 + ["assistant"] * 6 + ["system", "tool", "", None]
    conversations = {
        i: [row for row in ((rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 9)))
            if row[1] is not None or row[2] is not None]
        for i in range(300)
    }
    rows = [(i, *row, "x") for i, turns in conversations.items() for row in turns or [(None, None, None)]]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    got = {row[0]: tuple(row)[1:] for row in repair_report(frame).collect()}
    assert got == {i: expected(turns) for i, turns in conversations.items()}
    assert repair_report(frame.limit(0)).count() == 0


def test_conversation_without_id_or_turns(spark):
    rows = [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello."), (5, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {row.conv_id: (row.cost, row.audit, row.repaired_sha256) for row in repair_report(frame).collect()}
    assert got == {
        None: (0, "KK", sha256(b"user:Hi.\nassistant:Hello.").hexdigest()),
        5: (0, "", sha256(b"").hexdigest()),
    }


def test_long_conversation_needs_no_deep_recursion():
    user, assistant = 6, 9
    edits = list(cheapest_edits(bytes([user, assistant] * 30_000 + [user])))
    assert "".join(edit for edit, _, _ in edits) == "K" * 60_001 + "I"
