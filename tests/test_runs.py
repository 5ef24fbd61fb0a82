"""Launching runs: steps in order, each logged, and the first failure stops the run."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import F1_LINES, corpus_lines
from pyspark.sql import functions as F

from wordbond import schemas
from wordbond.plans import collocations as coll
from wordbond.plans import run_jobs
from wordbond.plans.run_jobs import launch
from wordbond.sources.corpus import UnknownLanguageError


def _log(spark, out):
    events = spark.read.schema(schemas.STEP_LOG).parquet(f"{out}/step_log").orderBy("event_id").collect()
    return [(e.step, e.status) for e in events]


def test_successful_run_logs_every_step(spark, scratch_dir):
    out = f"{scratch_dir}/run"
    report = launch(corpus_lines(spark, F1_LINES), "eng", out)
    assert report.count() == 6
    steps = ["count", "first_count", "second_count", "score"]
    assert _log(spark, out) == [(s, status) for s in steps for status in ("started", "succeeded")]


def test_failed_step_stops_the_run(spark, scratch_dir):
    out = f"{scratch_dir}/run"
    # A made-up damaged line makes counting fail in strict mode.
    lines = corpus_lines(spark, F1_LINES + ["red\t1995"])
    with pytest.raises(Exception):
        launch(lines, "eng", out, coll.Settings(on_malformed="strict"))
    log = _log(spark, out)
    assert log == [("count", "started"), ("count", "failed")]
    failed = spark.read.schema(schemas.STEP_LOG).parquet(f"{out}/step_log").where(F.col("status") == "failed").first()
    assert "malformed corpus line" in failed.message


def test_unknown_language_fails_before_any_step(spark, scratch_dir):
    with pytest.raises(UnknownLanguageError):
        launch(corpus_lines(spark, F1_LINES), "fr", f"{scratch_dir}/run")


def test_second_launch_continues_after_the_last_succeeded_step(spark, scratch_dir, monkeypatch):
    out = f"{scratch_dir}/run"
    attach_total = run_jobs.attach_total

    def failing(pairs, totals):
        # A made-up row that fails while the other tasks of the step write their part.
        bad = spark.range(1).select(*(
            (F.raise_error(F.lit("lost disk")) if c == "w1" else F.lit(None)).cast(t).alias(c)
            for c, t in attach_total(pairs, totals).dtypes))
        return attach_total(pairs, totals).unionByName(bad)

    lines = corpus_lines(spark, F1_LINES)
    monkeypatch.setattr(run_jobs, "attach_total", failing)
    with pytest.raises(Exception, match="lost disk"):
        launch(lines, "eng", out)
    monkeypatch.setattr(run_jobs, "attach_total", attach_total)
    more = lines.unionByName(corpus_lines(spark, ["red\t1990\t1000"], start_id=100))
    report = launch(more, "eng", out)
    expected = coll.run_collocations(lines, "eng", f"{scratch_dir}/whole").report
    assert sorted(report.collect()) == sorted(expected.collect())
    log = _log(spark, out)
    assert log == [
        ("count", "started"), ("count", "succeeded"), ("first_count", "started"), ("first_count", "succeeded"),
        ("second_count", "started"), ("second_count", "failed"), ("second_count", "started"),
        ("second_count", "succeeded"), ("score", "started"), ("score", "succeeded"),
    ]
    assert sorted(launch(more, "eng", out).collect()) == sorted(expected.collect())
    assert _log(spark, out) == log
    with pytest.raises(ValueError, match="holds a run"):
        launch(more, "heb", out)


def test_restart_logs_every_step_when_it_happens(spark, scratch_dir, monkeypatch):
    def event(number, run, step, status):
        return (number, run, "eng", step, status, dt.datetime(2026, 1, 1, 0, number), None)

    log = spark.createDataFrame(
        [event(1, 1, "count", "failed"), event(2, 2, "count", "succeeded"), event(3, 3, "second_count", "succeeded"), event(4, 4, "score", "succeeded")],
        schemas.STEP_LOG,
    )
    saved = spark.createDataFrame(
        [(1, 2, "counts", "red, 199\t30"), (2, 2, "counts", "tea, 199\t40"), (3, 2, "counts", "red tea, 199\t12"), (4, 2, "counts", "*, 199\t100"),
         (5, 3, "pair_stats", "red, tea, 199\t30, 40, 12, 100")],
        schemas.SAVED_STAGES,
    )
    lines = corpus_lines(spark, F1_LINES)
    report = run_jobs.finish_stopped_runs(log, saved, lines, f"{scratch_dir}/good")
    assert {(r.run_id, r.decade, r.phrase) for r in report.collect()} >= {(1, 1990, "red tea"), (2, 1990, "red tea"), (3, 1990, "red tea")}

    def fail(*_):
        raise OSError("disk full")

    monkeypatch.setattr(run_jobs.resume, "second_count_rows", fail)
    with pytest.raises(OSError):
        run_jobs.finish_stopped_runs(log, saved, lines, f"{scratch_dir}/bad")

    def events(folder):
        rows = spark.read.parquet(f"{scratch_dir}/{folder}/step_log").collect()
        return {(r.run_id, r.step, r.status) for r in rows}

    todo = {(1, "count"), *((run, step) for run in (1, 2) for step in ("first_count", "second_count")), *((run, "score") for run in (1, 2, 3))}
    assert events("good") == {(*step, status) for step in todo for status in ("started", "succeeded")}
    done = {(1, "count"), (1, "first_count"), (2, "first_count")}
    broken = {(1, "second_count"), (2, "second_count")}
    assert events("bad") == {(*s, x) for s in done for x in ("started", "succeeded")} | {(*s, x) for s in broken for x in ("started", "failed")}
