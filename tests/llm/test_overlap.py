"""Groups by shared shingles against comparing all pairs."""

from __future__ import annotations

import random
import re

from wordbond.llm.overlap import overlap_groups


def shingles(text: str | None, size: int) -> set[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_pairs(texts: dict[int, str | None], size: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                linked = sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if linked and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def edited_texts(rng: random.Random) -> dict[int, str | None]:
    """Made-up texts of many sizes with copies from nearly equal to too different."""
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "two words", "a b c d", "a b c d e", "é a b c"]
    common = " ".join(f"shared{i}" for i in range(40))
    for size in (5, 9, 12, 14, 20, 31, 47, 80, 150, 400, 1500):
        for _ in range(2):
            words = [f"w{rng.randrange(3000)}" for _ in range(size)]
            texts.append(" ".join(words))
            for share in (0, 0.005, 0.01, 0.015, 0.02, 0.025, 0.03):
                copy = [w if rng.random() >= share else f"new{rng.randrange(999)}" for w in words]
                texts.append(" ".join(copy[rng.randrange(3) :]))
            texts.append(f"{common} {texts[-1]}")
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_groups_equal_those_of_all_pairs(spark):
    texts = edited_texts(random.Random(11))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for size, percent in ((4, 85), (5, 80), (2, 60)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_groups(docs, size, percent).collect()}
        groups = groups_by_pairs(texts, size, percent)
        assert got == {i: (len(shingles(t, size)), groups[i]) for i, t in texts.items()}


def test_near_copies_that_reach_each_other_only_through_others(spark):
    words = [f"w{i}" for i in range(200)]
    chain = {i: " ".join(words[3 * i : 3 * i + 120]) for i in range(25)}
    docs = spark.createDataFrame(list(chain.items()), "doc_id long, text string")
    assert {r.component_id for r in overlap_groups(docs, 4, 85).collect()} == {0}


def test_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(7, text, 1), (7, text, 1), (None, text.upper(), 2), (3, text + " end", 3), (None, None, 4), (None, "alone", 5), (9, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size int")
    got = [(r.doc_id, r.n_shingles, r.component_id) for r in overlap_groups(docs, 4, 85).collect()]
    assert sorted(got, key=str) == sorted(
        [(7, 57, 3), (7, 57, 3), (None, 57, 3), (3, 58, 3), (None, 0, None), (None, 1, None), (9, 0, 9)], key=str
    )
    assert overlap_groups(docs.limit(0)).count() == 0
