"""Legal but unusual input: late rows in many partitions, huge counts, independent pairs, empty merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wordbond import schemas
from wordbond.functions import llr
from wordbond.plans import corpus_jobs, score_jobs
from wordbond.plans.merge import merge_lines


@pytest.mark.parametrize("partitions", [1, 16, 200])
@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_late_records_do_not_depend_on_partitions(spark, scratch_dir, partitions, adaptive):
    start = dt.datetime(2020, 1, 1)
    # Record 700 lands ten hours ahead of its turn, so the records of the next nine hours are late.
    landed = [start + dt.timedelta(minutes=i) + dt.timedelta(hours=10 * (i == 700)) for i in range(3000)]
    rows = [(i, "eng", 1, t, "a\t1990\t1") for i, t in enumerate(landed)]
    spark.createDataFrame(rows, schemas.NGRAM_LINES).write.parquet(f"{scratch_dir}/ngram_lines.parquet")
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, (str(partitions), adaptive)):
            spark.conf.set(name, value)
        got = {r.line_id: r.lag_seconds for r in corpus_jobs.late_records(spark, scratch_dir).collect()}
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert got == {i: (1300 - i) * 60 for i in range(701, 1240)}


def test_huge_counts_have_a_score(spark):
    big = 9_000_000_000_000_000_000
    row = spark.createDataFrame([(big - 10, big - 5, big - 20, big)], "c1 long, c2 long, c12 long, n long")
    defined = row.select(llr.consistent_counts(*(F.col(c) for c in ("c1", "c2", "c12", "n")))).first()[0]
    assert defined is False  # the union would be larger than the corpus; the sum no longer overflows


def test_independent_pairs_do_not_differ(spark, monkeypatch):
    stats = spark.createDataFrame(
        [("eng", 1990, "a", "b", 2, 2, 1, 4)], "lang string, decade int, w1 string, w2 string, c1 long, c2 long, c12 long, n long"
    )
    monkeypatch.setattr(score_jobs, "pair_stats", lambda *_: stats)
    assert score_jobs.direct_vs_stable(spark, "").first()["differ"] == 0


def test_first_merge_may_count_nothing(spark, scratch_dir):
    nothing = spark.createDataFrame([], schemas.NGRAM_LINES)
    assert merge_lines(f"{scratch_dir}/store", nothing).count() == 0
    line = spark.createDataFrame([(1, "eng", 1, dt.datetime(2020, 1, 1), "zebra\t1990\t3\t1\t1")], schemas.NGRAM_LINES)
    assert [tuple(r) for r in merge_lines(f"{scratch_dir}/store", line).collect()] == [("eng", 1990, "zebra", None, 3)]
