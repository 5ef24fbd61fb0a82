"""Stored times are wall-clock times, whatever the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest

from wordbond import schemas
from wordbond.functions.columns import start_of_hour
from wordbond.plans.corpus_jobs import late_records


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_hour_that_clocks_skip(spark, new_york):
    frame = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),)], "landed_at timestamp_ntz")
    assert frame.select(start_of_hour(frame["landed_at"])).first()[0] == dt.datetime(2026, 3, 8, 2)


def test_lag_across_a_change_of_clocks(spark, new_york, scratch_dir):
    times = [dt.datetime(2026, 3, 8, 4, 0, 1), dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30)]
    rows = [(i, "eng", 1, time, "red\t1990\t1") for i, time in enumerate(times)]
    spark.createDataFrame(rows, schemas.NGRAM_LINES).write.parquet(f"{scratch_dir}/ngram_lines.parquet")
    assert [tuple(row) for row in late_records(spark, scratch_dir).select("line_id", "lag_seconds").collect()] == [(1, 9001)]
