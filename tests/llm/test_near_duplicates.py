"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random
import re

import xxhash
from wordbond.llm.components import connected_components
from wordbond.llm.simhash import fingerprint, linked_fingerprints, near_duplicate_groups, near_duplicate_report


def plain_fingerprint(text: str) -> int:
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > len(hashes) / 2)


def groups_by_pairs(prints: dict[int, int]) -> dict[int, int]:
    """Smallest reachable id by repeatedly comparing every pair."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprint_matches_plain_computation():
    for text in ["", " \n", "One", "one Two", "É été UN deux trois", "a b c d e f a b c d", "x " * 700]:
        assert fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_links_connect_exactly_the_pairs_within_two_bits(spark):
    rng = random.Random(5)
    values = [0, (1 << 64) - 1]
    for _ in range(40):
        value = rng.getrandbits(64)
        for flips in (0, 1, 2, 3, 4):
            values.append(value)
            for bit in rng.sample(range(64), flips):
                values[-1] ^= 1 << bit
    prints = dict(enumerate(dict.fromkeys(values)))
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in prints.values()]
    links = linked_fingerprints(spark.createDataFrame(signed, "fingerprint long"))
    roots = {r.node % 2**64: r.root % 2**64 for r in connected_components(links).collect()}
    expected = groups_by_pairs(prints)
    found = {}
    for key, value in prints.items():
        found.setdefault(roots.get(value, value), set()).add(key)
    wanted = {}
    for key, root in expected.items():
        wanted.setdefault(root, set()).add(key)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, wanted.values()))


def test_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [
        (5, text, 1), (3, text.upper(), 1), (9, text + " end", 1), (4, "quite another text than that", 1),
        (8, None, 1), (7, "", 1), (12, " \t\n", 1), (None, "a text without an id", 1), (20, "twice", 1), (20, "twice", 1),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    expected = groups_by_pairs({i: plain_fingerprint(t or "") for i, t, _ in rows if i is not None})
    assert got == sorted([*((i, expected[i]) for i, _, _ in rows if i is not None), (None, None)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_report_shows_fingerprints_in_hexadecimal(spark, scratch_dir):
    texts = ["One two three", "one TWO three", "", "something else entirely said here"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = near_duplicate_report(spark, scratch_dir).collect()
    assert {r.doc_id: r.fingerprint for r in rows} == {i: f"{plain_fingerprint(t):016x}" for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 3}
