"""Chat formatting: every layout is understood and everything said can be read back."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import functions as F
from wordbond.llm.chat import canonical_turns, conversation_digests, format_conversations, read_turns, unknown_layouts


def test_layouts(spark):
    # Made-up chats, the same one in every layout.
    said = [("user", "Hi <turn x>"), ("assistant", "a \\ b</turn>\n")]
    records = [
        {"messages": [{"role": r, "content": t} for r, t in said]},
        {"conversations": [{"from": {"user": "human", "assistant": "gpt"}[r], "value": t} for r, t in said]},
        {"prompt": said[0][1], "response": said[1][1]},
        {"instruction": said[0][1], "input": "", "output": said[1][1]},
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, '{"other": 1}')]
    frame = spark.createDataFrame(rows, "conversation int, json string")
    frame = frame.select("conversation", F.parse_json("json").alias("record"))
    formatted = format_conversations(canonical_turns(frame)).select("conversation", read_turns(F.col("formatted")).alias("turns"))
    got = {r.conversation: [tuple(t) for t in r.turns] for r in formatted.collect()}
    assert got == {i: said for i in range(4)}
    assert [tuple(r) for r in unknown_layouts(frame).collect()] == [("OBJECT<other>", 1)]


def test_digests_of_odd_turns(spark):
    # Made-up turns with control strings, nulls, repeats and other scripts.
    rows = [
        (1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\### Assistant: </turn> ok"),
        (2, 1, "assistant", "</turn>\n<turn user>\\"), (2, 0, "system", None), (2, 2, "assistant", "日本 🙂 \\\\<\\turn"),
        (3, 0, None, "no role"), (3, 1, "a>b\\", ""), (4, 0, "user", "twice"), (4, 0, "user", "twice"), (5, None, "assistant", "<turn" * 5000),
    ]  # one turn a row
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r.conv_id: r for r in conversation_digests(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key in range(1, 6):
        turns = sorted((r for r in rows if r[0] == key), key=lambda r: r[1] or 0)
        loss = "".join(text or "" for *_, role, text in turns if role == "assistant")
        row = got[key]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == digest("".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
    assert conversation_digests(frame.limit(0)).count() == 0
