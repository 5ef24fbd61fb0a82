"""Benchmark passages in documents against looking for every window in every text."""

from __future__ import annotations

import random
import re

from wordbond.llm.contamination import find_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text: str | None) -> list[str]:
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_result(text: str | None, items: list[tuple[str, str | None]]) -> tuple:
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        item_words = plain_words(item)
        size = min(13, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                names.add(name)
    return len(words), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(words)


def test_matches_plain_search(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["été", "ÉCOLE", "x-y", "1999"]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(f"i{k}", prose(rng.choice([1, 3, 12, 13, 14, 20, 60, 200]))) for k in range(25)]
    items += [("i100", items[4][1].upper() + " more"), ("none", None), ("blank", " .,"), ("same", "a b " * 40)]
    texts: list[str | None] = [None, "", "..", "a b " * 300, prose(5000), "a b"]
    for _ in range(60):
        parts = [prose(rng.choice([0, 1, 40, 900]))]
        for _ in range(rng.randrange(3)):
            words = plain_words(rng.choice(items)[1])
            start = rng.randrange(max(1, len(words) - 12))
            parts += [", ".join(words[start : start + rng.choice([5, 12, 13, 17, 80])]), prose(rng.choice([0, 30]))]
        texts.append("\n".join(parts))
    texts.append(texts[-1])
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in find_contamination(docs, benchmark).collect()}
    assert got == {i: plain_result(t, items) for i, t in enumerate(texts)}
    assert sum(r[1] > 0 for r in got.values()) > 20
    assert find_contamination(docs.limit(0), benchmark).count() == 0
    assert find_contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0
