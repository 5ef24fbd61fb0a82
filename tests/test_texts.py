"""Corpus lines made from texts, and texts dated by the corpus."""

from __future__ import annotations

import pytest
from frames import compare, duckdb_result
from pyspark.sql import functions as F

from wordbond.plans import text_jobs
from wordbond.plans.text_jobs import DATED_TEXTS_SQL, corpus_of_texts, count_texts, date_by_words, date_texts
from wordbond.sources.corpus import load_ngram_records


def test_counts_of_texts_become_corpus_lines(spark, scratch_dir):
    texts = [
        (1, "eng", 1990, "Red wine, red  wine\nred\ttea 2nd"),
        (2, "eng", 1990, "red wine"),
        (2, "eng", 1990, "red wine"),
        (3, "heb", 1991, "שלום לך"),
        (4, None, 1990, "no language"), (5, "eng", None, "no year"), (6, "eng", 1990, None), (7, "eng", 1990, " 12 "),
    ]
    frame = spark.createDataFrame(texts, "doc_id long, lang string, year int, text string")
    counts = corpus_of_texts(frame, f"{scratch_dir}/lines")
    got = {(r.w1, r.w2): (r.match_count, r.volume_count) for r in counts.where("lang = 'eng'").collect()}
    assert got == {
        ("Red", None): (1, 1), ("red", None): (4, 2), ("wine", None): (4, 2), ("tea", None): (1, 1), ("nd", None): (1, 1),
        ("Red", "wine"): (1, 1), ("red", "wine"): (3, 2),
    }
    lines = spark.read.text(f"{scratch_dir}/lines").select(
        F.monotonically_increasing_id().alias("line_id"), "lang", "gram", F.lit(None).cast("timestamp_ntz").alias("landed_at"), "value"
    )
    read = {(r.lang, r.w1, r.w2, r.year, r.occurrences) for r in load_ngram_records(lines).collect()}
    assert read == {(r.lang, r.w1, r.w2, r.year, r.match_count) for r in counts.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_dated_texts_match_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    problems = compare(date_texts(spark, tables).toPandas(), duckdb_result(tables, DATED_TEXTS_SQL))
    assert not problems, "\n".join(problems)


def test_dates_of_small_texts(spark):
    counts = spark.createDataFrame(
        [("eng", 1950, "radio", 9), ("eng", 1950, "tea", 1), ("eng", 1990, "web", 9), ("eng", 1990, "tea", 1)],
        "lang string, decade int, word string, cnt bigint",
    )
    texts = [(1, "en", "the web"), (2, "eng", "radio, radio web"), (3, "en", "tea"), (4, "fr", "web"), (5, "en", "unknown"), (6, "en", None)]
    dated = date_by_words(spark.createDataFrame(texts, "doc_id long, lang string, text string"), counts)
    assert {r.doc_id: (r.words, r.decade) for r in dated.collect()} == {1: (1, 1990), 2: (3, 1950), 3: (1, 1950)}
    assert date_by_words(spark.createDataFrame([], "doc_id long, lang string, text string"), counts).count() == 0


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_texts_are_dated_without_shuffling_their_words(spark):
    counts = spark.createDataFrame([("eng", 1950, "tea", 1)], "lang string, decade int, word string, cnt bigint")
    texts = spark.createDataFrame([(1, "en", "tea")], "doc_id long, lang string, text string")
    assert "explode(regexp_extract_all" not in _plan(date_by_words(texts, counts))


def test_ngrams_of_texts_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(text_jobs, "COUNTED_AT_ONCE", 2)
    texts = spark.createDataFrame([(1, "eng", 1990, "red wine")], "doc_id long, lang string, year int, text string")
    assert _plan(count_texts(texts)).count("Exchange hashpartitioning(lang") == 1
