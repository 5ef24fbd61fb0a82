"""Validation of corpus lines and of saved stage lines, including deliberately odd input."""

from __future__ import annotations

from builders import corpus_lines

from wordbond.sources import corpus, stages
from wordbond.sources.text_layouts import counts_lines


def reasons(spark, values):
    lines = corpus_lines(spark, values)
    bad = {r.value: r.reason for r in corpus.malformed_lines(lines).collect()}
    good = {r.ngram for r in corpus.load_ngram_records(lines).collect()}
    return bad, good


def test_malformed_reasons_in_check_order(spark):
    # Made-up damaged lines, one per failure kind.
    cases = {
        "red\t1995": "fields",
        "red\t1995\t": "fields",
        "": "fields",
        "\t1995\t3": "words",
        "red  wine\t1995\t3": "words",
        " red\t1995\t3": "words",
        "dry red wine\t1995\t1": "words",
        "red\t19x5\t3": "year",
        "red\t99999999999\t3": "year",
        "red\t 1990\t3": "year",
        "red\t1995\tx": "count",
        "red\t1995\t-3": "count",
        "red\t1995\t99999999999999999999": "count",
        "red\t1995\t\t5": "count",
    }
    bad, good = reasons(spark, list(cases))
    assert bad == cases
    assert good == set()


def test_odd_but_valid_lines(spark):
    values = [
        "wine,\t1995\t3",
        "café\t1995\t1",
        "café\t1995\t1",
        "a b\t1995\t2",
        "red\t1995\t3\t\t",
        "red\t2147483647\t1",
        "red\t0001995\t9000000000",
        "The the\t1995\t1",
    ]
    lines = corpus_lines(spark, values)
    records = corpus.load_ngram_records(lines).orderBy("line_id").collect()
    assert len(records) == len(values)
    assert records[0].w1 == "wine,"
    assert records[1].w1 != records[2].w1
    assert records[3].w1 == "a b" and records[3].w2 is None
    assert records[5].year == 2147483647 and records[5].decade == 2147483640
    assert records[6].year == 1995 and records[6].occurrences == 9_000_000_000
    assert (records[7].w1, records[7].w2) == ("The", "the")


def test_stage_lines_round_trip(spark):
    rows = spark.createDataFrame(
        [("ngram", 1990, "red", "wine", 15), ("ngram", 1990, "red", None, 30),
         ("total", 1990, None, None, 100), ("ngram", 1990, ",", "wine", 2), ("ngram", 1990, "wine,", None, 4)],
        "kind string, decade int, w1 string, w2 string, cnt bigint",
    )
    lines = counts_lines(rows)
    values = sorted(r.value for r in lines.collect())
    assert "red wine, 199\t15" in values
    assert "red, 199\t30" in values
    assert "*, 199\t100" in values
    saved = lines.selectExpr("monotonically_increasing_id() as line_id", "7L as run_id", "'counts' as stage", "value")
    back = {(r.kind, r.decade, r.w1, r.w2, r.cnt) for r in stages.read_counts(saved).collect()}
    assert back == {
        ("pair", 1990, "red", "wine", 15),
        ("word", 1990, "red", None, 30),
        ("total", 1990, None, None, 100),
        ("pair", 1990, ",", "wine", 2),
        ("word", 1990, "wine,", None, 4),
    }


def test_reserved_token_cannot_be_written(spark):
    import pytest

    rows = spark.createDataFrame([("ngram", 1990, "*", None, 5)], "kind string, decade int, w1 string, w2 string, cnt bigint")
    with pytest.raises(Exception, match="reserved token"):
        counts_lines(rows).collect()


def test_pairs_c1_and_pair_stats_lines(spark):
    # Made-up saved lines: valid ones of each kind plus damaged ones.
    values = [
        (1, "pairs_c1", "red, wine, 199\t30, -1, 15"),
        (2, "pairs_c1", "*, wine, 199\t-1, 20, -1"),
        (3, "pairs_c1", "*, *, 199\t100, -1, -1"),
        (4, "pairs_c1", "*, wine, 199\t-1, 20, -1, x"),
        (5, "pair_stats", "red, wine, 199\t30, 20, 15, 100"),
        (6, "pair_stats", "red, wine, 199 30, 20, 15, 100"),
        (7, "counts", "wine,, 185\t4"),
        (8, "counts", ""),
    ]
    saved = spark.createDataFrame([(i, 1, s, v) for i, s, v in values], "line_id bigint, run_id bigint, stage string, value string")
    pc = {r.line_id: (r.kind, r.decade, r.w1, r.w2, r.c1, r.c12, r.cnt, r.n) for r in stages.read_pairs_c1(saved).collect()}
    assert pc == {
        1: ("pair", 1990, "red", "wine", 30, 15, None, None),
        2: ("word", 1990, None, "wine", None, None, 20, None),
        3: ("total", 1990, None, None, None, None, None, 100),
    }
    ps = [(r.line_id, r.c1, r.c2, r.c12, r.n) for r in stages.read_pair_stats(saved).collect()]
    assert ps == [(5, 30, 20, 15, 100)]
    counts = [(r.kind, r.decade, r.w1, r.cnt) for r in stages.read_counts(saved).collect()]
    assert counts == [("word", 1850, "wine,", 4)]
    assert {r.line_id for r in stages.stage_quarantine(saved).collect()} == {4, 6, 8}
