"""Step events of runs: reading the step log and appending to it.

A run executes its steps in order: ``count``, ``first_count``, ``second_count``, ``score``.
Status values are compared after trimming spaces and ignoring case; events without a status are
ignored; a repeated event (same ``event_id``) counts once.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond import schemas
from wordbond.sources.tables import literal_rows

STEPS = ("count", "first_count", "second_count", "score")

T = TypeVar("T")


def step_position(step: Column) -> Column:
    """0-based position of a step in run order (NULL for an unknown step)."""
    expr = None
    for i, name in enumerate(STEPS):
        expr = F.when(step == name, F.lit(i)) if expr is None else expr.when(step == name, F.lit(i))
    return expr


def step_at(position: Column) -> Column:
    """The step name at a 0-based position (NULL outside the run order)."""
    return F.try_element_at(F.array(*[F.lit(s) for s in STEPS]), position + 1)


def clean_events(step_log: DataFrame) -> DataFrame:
    """One row per event with a status, status lower-cased and trimmed of spaces."""
    return (
        step_log.distinct()
        .withColumn("status", F.lower(F.trim(F.col("status"))))
        .where(F.col("status").isNotNull())
    )


def run_status(step_log: DataFrame) -> DataFrame:
    """Per (run_id, step): status and time of the latest event, and the number of attempts."""
    events = clean_events(step_log)
    latest = F.max_by(F.struct("status", "logged_at"), F.struct("logged_at", "event_id"))
    return (
        events.groupBy("run_id", "step")
        .agg(latest.alias("_last"), F.count_distinct(F.when(F.col("status") == "started", F.col("event_id"))).alias("attempts"))
        .select("run_id", "step", F.col("_last.status").alias("status"), F.col("_last.logged_at").alias("last_at"), "attempts")
    )


def failed_steps(step_log: DataFrame) -> DataFrame:
    """Every logged failure with its error text."""
    return clean_events(step_log).where(F.col("status") == "failed").select(
        "event_id", "run_id", "lang", "step", "logged_at", "message"
    )


def restart_point(step_log: DataFrame) -> DataFrame:
    """Per run: its furthest succeeded step, the step to restart from and the number of failures."""
    events = step_log.distinct().withColumn("status", F.lower(F.trim(F.col("status"))))
    pos = step_position(F.col("step"))
    per_run = events.groupBy("run_id", "lang").agg(
        F.max(F.when(F.col("status") == "succeeded", pos)).alias("_done"),
        F.count_if(F.col("status") == "failed").alias("failures"),
    )
    return per_run.select(
        "run_id",
        "lang",
        step_at(F.col("_done")).alias("last_done"),
        F.when(F.col("_done").isNull(), F.lit("count")).otherwise(step_at(F.col("_done") + 1)).alias("next_step"),
        F.col("failures").cast("bigint").alias("failures"),
    )


class StepLogger:
    """Appends step events of one run to a Parquet step log with the ``step_log`` schema."""

    def __init__(self, spark: SparkSession, path: str, run_id: int, lang: str):
        self.spark, self.path, self.run_id, self.lang = spark, path, run_id, lang

    def log(self, step: str, status: str, message: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = [(time.time_ns() // 1000, self.run_id, self.lang, step, status, now, message)]
        literal_rows(self.spark, schemas.STEP_LOG, row).write.mode("append").parquet(self.path)

    def run(self, step: str, action: Callable[[], T]) -> T:
        """Log ``started``, run ``action``, then log ``succeeded`` or ``failed`` (and re-raise)."""
        self.log(step, "started")
        try:
            result = action()
        except Exception as exc:
            self.log(step, "failed", f"{type(exc).__name__}: {exc}")
            raise
        self.log(step, "succeeded")
        return result

    def events(self) -> DataFrame:
        return self.spark.read.schema(schemas.STEP_LOG).parquet(self.path)

