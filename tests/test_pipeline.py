"""End-to-end collocation runs on small corpora built by the tests."""

from __future__ import annotations

import pytest
from builders import F1_LINES, corpus_lines
from pyspark.sql import functions as F

from wordbond.operators.stopwords import drop_stop_words, preset
from wordbond.plans import collocations as coll
from wordbond.sources import corpus
from wordbond.sources.text_layouts import write_report_text


def ranked_rows(spark, values, settings=coll.Settings(), lang="eng", stop_words=None):
    lines = corpus_lines(spark, values, lang)
    ranked = coll.find_collocations(lines, lang, settings, stop_words)
    return {(r.decade, r.w1, r.w2): r for r in ranked.collect()}


def test_worked_example(spark):
    got = ranked_rows(spark, F1_LINES)
    expected = {
        (1990, "red", "wine"): (30, 20, 15, 100, 22.467044, 1),
        (1990, "strong", "tea"): (10, 40, 8, 100, 7.447031, 2),
        (1990, "strong", "wine"): (10, 20, 1, 100, 0.802308, 3),
        (1990, "red", "tea"): (30, 40, 12, 100, 0.0, 4),
        (2000, "New", "York"): (5, 5, 5, 20, 22.493406, 1),
        (2000, "York", "The"): (5, 10, 1, 20, 2.531513, 2),
    }
    assert set(got) == set(expected)
    for key, (c1, c2, c12, n, g2, rank) in expected.items():
        row = got[key]
        assert (row.c1, row.c2, row.c12, row.n, row.rank) == (c1, c2, c12, n, rank)
        assert row.g2 == pytest.approx(g2, abs=1e-6)
        assert row.phrase == f"{key[1]} {key[2]}"


def test_legacy_order_ranks_weakest_first(spark):
    got = ranked_rows(spark, F1_LINES, coll.COMPAT)
    ranks = {k: r.rank for k, r in got.items()}
    assert ranks[(1990, "red", "tea")] == 1
    assert ranks[(1990, "strong", "wine")] == 2
    assert ranks[(1990, "strong", "tea")] == 3
    assert ranks[(1990, "red", "wine")] == 4
    assert ranks[(2000, "York", "The")] == 1
    assert ranks[(2000, "New", "York")] == 2


@pytest.mark.parametrize("partitions", ["1", "2", "7"])
def test_result_does_not_depend_on_partitioning(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = ranked_rows(spark, F1_LINES)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got[(1990, "red", "wine")].g2 == pytest.approx(22.467044, abs=1e-6)
    assert len(got) == 6


def test_punctuation_token_gets_its_own_count(spark):
    got = ranked_rows(spark, F1_LINES + ["!\t1995\t5", "red !\t1995\t2"])
    row = got[(1990, "red", "!")]
    assert (row.c1, row.c2, row.n) == (30, 5, 105)


def test_pair_with_uncounted_word_is_dropped(spark):
    base = ranked_rows(spark, F1_LINES)
    got = ranked_rows(spark, F1_LINES + ["ruby wine\t1995\t2"])
    assert (1990, "ruby", "wine") not in got
    assert {k: (r.c1, r.c2, r.c12, r.n) for k, r in got.items()} == {
        k: (r.c1, r.c2, r.c12, r.n) for k, r in base.items()
    }


def test_star_is_an_ordinary_word(spark):
    got = ranked_rows(spark, F1_LINES + ["*\t1995\t5", "red *\t1995\t2"])
    row = got[(1990, "red", "*")]
    assert (row.c1, row.c2, row.n) == (30, 5, 105)


def test_counts_beyond_32_bits(spark):
    lines = corpus_lines(spark, ["big\t1980\t2000000000", "big\t1981\t2000000000"])
    counts = coll.counts_of(coll.kept_records(lines, "eng")).collect()
    assert [(r.decade, r.w1, r.cnt) for r in counts] == [(1980, "big", 4_000_000_000)]


def test_ties_do_not_extend_the_cut(spark):
    extra = []
    for i in range(150):
        extra += [f"a{i:03d}\t1970\t1", f"b{i:03d}\t1970\t1", f"a{i:03d} b{i:03d}\t1970\t1"]
    got = ranked_rows(spark, F1_LINES + extra)
    decade_1970 = sorted((r.rank, r.w1, r.w2) for k, r in got.items() if k[0] == 1970)
    assert len(decade_1970) == 100
    assert decade_1970[0] == (1, "a000", "b000")
    assert decade_1970[-1] == (100, "a099", "b099")


def test_copies_of_a_line_count_once(spark):
    lines = corpus_lines(spark, F1_LINES)
    doubled = lines.unionByName(lines.where(F.col("value").startswith("red")))
    ranked = coll.find_collocations(doubled, "eng")
    row = ranked.where("w1 = 'red' and w2 = 'wine'").first()
    assert (row.c1, row.c12) == (30, 15)


def test_unknown_language_fails(spark):
    lines = corpus_lines(spark, F1_LINES)
    with pytest.raises(corpus.UnknownLanguageError):
        coll.find_collocations(lines, "xx")
    with pytest.raises(corpus.UnknownLanguageError):
        corpus.select_corpus(lines, "ENG")


def test_strict_mode_fails_on_malformed_line(spark):
    lines = corpus_lines(spark, F1_LINES + ["red\t1995"])
    with pytest.raises(Exception, match="malformed corpus line"):
        coll.find_collocations(lines, "eng", coll.Settings(on_malformed="strict")).collect()
    assert len(coll.find_collocations(lines, "eng").collect()) == 6


STOP_CASES = [
    ("the", False, True),
    ("The", True, True),
    ("computer science", False, True),
    ("fify", False, True),
    ("fifty", True, True),
    ("של", True, False),
    ("יין של", True, False),
    ("יין אדום", True, True),
    ("*", True, False),
    ("wine .", True, False),
    (",", True, True),
]


def test_preset_stop_lists(spark):
    values = [f"{ngram}\t1995\t1" for ngram, _, _ in STOP_CASES]
    records = corpus.load_ngram_records(corpus_lines(spark, values))
    kept_eng = {r.ngram for r in drop_stop_words(records, preset("eng")).collect()}
    kept_heb = {r.ngram for r in drop_stop_words(records, preset("heb")).collect()}
    for ngram, eng_keeps, heb_keeps in STOP_CASES:
        assert (ngram in kept_eng) == eng_keeps, ngram
        assert (ngram in kept_heb) == heb_keeps, ngram


def test_preset_sizes():
    assert len(set(preset("eng"))) == 319
    assert len(set(preset("heb"))) == 150
    assert preset("en") == preset("eng")


def test_report_lines_are_written_in_rank_order(spark, scratch_dir):
    rows = [(decade, rank, f"w{rank} x", -float(rank)) for decade in (1990, 2000) for rank in (3, 1, 2)]
    report = spark.createDataFrame(rows, "decade int, rank int, phrase string, g2 double").repartition(3)
    write_report_text(report, f"{scratch_dir}/report")
    for decade in (1990, 2000):
        lines = [r.value for r in spark.read.text(f"{scratch_dir}/report/decade={decade}").collect()]
        assert lines == [f"{decade}\tw1 x : -1.0", f"{decade}\tw2 x : -2.0", f"{decade}\tw3 x : -3.0"]
