"""Legacy marker-row counts against a direct replay of the two sorted passes."""

from __future__ import annotations

from builders import F1_LINES, corpus_lines

from wordbond.operators.legacy import legacy_marker_counts
from wordbond.plans import collocations as coll


def java(s):
    """Java's String order is UTF-16 code-unit order."""
    return s.encode("utf-16-be")


def replay(counts_rows):
    """The legacy passes as plain loops: one reducer per language, keys in Java string order."""
    out = {}
    by_lang = {}
    for lang, decade, w1, w2, cnt in counts_rows:
        by_lang.setdefault(lang, []).append((decade, w1, w2, cnt))
    for lang, rows in by_lang.items():
        first = []
        totals = {}
        for decade, w1, w2, cnt in rows:
            if w2 is None:
                totals[decade] = totals.get(decade, 0) + cnt
                if w1 != "*":
                    first.append((decade, w1, "*", cnt, None, None))
                    first.append((decade, "*", w1, None, cnt, None))
            else:
                first.append((decade, w1, w2, -1, -1, cnt))
        first += [(d, "*", "*", n, None, None) for d, n in totals.items()]
        first.sort(key=lambda r: (r[0], java(r[1]), java(r[2]), r[5] is not None, r[5] or 0))
        carry, second = 0, []
        for d, a, b, x, y, z in first:
            if b == "*" and a != "*":
                carry = x
            else:
                second.append((d, a, b, carry if a != "*" else x, y, z))
        second.sort(key=lambda r: (r[0], java(r[2]), java(r[1]), r[5] is not None, r[5] or 0))
        c2 = n = 0
        for d, a, b, x, y, z in second:
            if a == "*":
                if b == "*":
                    n = x
                else:
                    c2 = y
            else:
                out[(lang, d, a, b)] = (x, c2, z, n)
    return out


def test_matches_replay_of_sorted_passes(spark):
    # Made-up rows: a pair whose second word sorts before '*', a pair with an uncounted word,
    # and a decade whose first pair sorts before any word marker.
    extra = ["!\t1995\t5", "red !\t1995\t2", "ruby wine\t1995\t2", "aardvark zebra\t1980\t3", "zebra\t1980\t4"]
    lines = corpus_lines(spark, F1_LINES + extra)
    counts = coll.counts_of(coll.kept_records(lines, "eng"))
    rows = [tuple(r) for r in counts.select("lang", "decade", "w1", "w2", "cnt").collect()]
    expected = replay(rows)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        got = {(r.lang, r.decade, r.w1, r.w2): (r.c1, r.c2, r.c12, r.n, r.borrowed) for r in legacy_marker_counts(counts).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {k: v[:4] for k, v in got.items()} == expected
    assert got[("eng", 1990, "red", "wine")][4] is False
    assert got[("eng", 1990, "ruby", "wine")][4] is True
    assert got[("eng", 1990, "red", "!")][4] is True
