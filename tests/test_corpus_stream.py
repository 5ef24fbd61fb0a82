"""The streaming job on lines that arrive twice, are malformed or lack fields."""

from __future__ import annotations

from datetime import datetime

import pytest

from wordbond import schemas
from wordbond.streaming import corpus_stream as cs

HOUR = datetime(2026, 2, 2, 10)
# Made up for the test: copies, malformed lines and a line without a value.
FIRST = [
    (1, "eng", 1, HOUR, "red\t1990\t5"), (1, "eng", 1, HOUR, "red\t1990\t5"), (2, "eng", 2, HOUR, "red wine\t1991\t3\t2"),
    (3, "eng", 1, HOUR, "red\tlong ago\t5"), (4, "eng", 1, HOUR, None), (5, "eng", 1, HOUR, "the\t1990\t9"),
]
LATER = [(1, "eng", 1, HOUR, "red\t1990\t5"), (3, "eng", 1, HOUR, "red\tlong ago\t5"), (6, "heb", 1, None, "יין\t2001\t4")]


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    base = tmp_path_factory.mktemp("stream")
    paths = cs.StreamPaths(out_dir=f"{base}/out", checkpoint=f"{base}/checkpoint")
    for rows in (FIRST, LATER):
        lines = spark.createDataFrame(rows, schemas.NGRAM_LINES)
        lines.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        cs.run_until_caught_up(spark, f"{base}/landing", paths)
    return paths


def test_outputs_of_copies_and_malformed_lines(spark, streamed):
    assert {tuple(row) for row in cs.stream_counts(spark, streamed).collect()} == {
        ("eng", 1990, "red", None, 5), ("eng", 1990, "red", "wine", 3), ("heb", 2000, "יין", None, 4),
    }
    assert {tuple(row) for row in cs.stream_totals(spark, streamed).collect()} == {("eng", 1990, 5), ("heb", 2000, 4)}
    assert sorted(tuple(row) for row in cs.stream_quarantine(spark, streamed).collect()) == [
        (3, "eng", "red\tlong ago\t5", "year"), (4, "eng", None, "words"),
    ]
    assert {tuple(row) for row in cs.landing_volume(spark, streamed).collect()} == {("eng", HOUR, 5, 2, 17), ("heb", None, 1, 0, 4)}


def test_copies_are_dropped_before_lines_are_parsed(spark):
    lines = spark.createDataFrame(FIRST, schemas.NGRAM_LINES)
    plan = cs.first_deliveries(lines)._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("Exchange", 1)
    assert "Generate" in above and "Generate" not in below


def test_held_batch_has_only_what_its_outputs_use(spark, tmp_path, monkeypatch):
    held, landing_rows = [], cs._landing_rows

    def kept_rows(batch):
        held.extend(batch.collect())
        return landing_rows(batch)

    monkeypatch.setattr(cs, "_landing_rows", kept_rows)
    batch = cs.first_deliveries(spark.createDataFrame(FIRST, schemas.NGRAM_LINES))
    cs.batch_writer(cs.StreamPaths(f"{tmp_path}/out", f"{tmp_path}/checkpoint"), rankings=False)(batch, 0)
    assert {row.line_id: row.value for row in held} == {1: None, 2: None, 3: "red\tlong ago\t5", 4: None, 5: None}
    assert not {"ngram", "gram", "year"} & set(held[0].asDict())
