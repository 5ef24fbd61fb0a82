"""Jobs over saved stage lines and stage writers: reading, quarantining, rewriting and resuming.

Outputs are written under a fresh folder of ``spark.checkpoint.dir`` and read back, one folder per
run (and per decade for reports), so a rerun or a lost executor never leaves a half-written run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.plans import resume
from wordbond.plans.corpus_jobs import count_stage_rows, lines
from wordbond.session import work_dir
from wordbond.sources import corpus, stages
from wordbond.sources.tables import load_table, save_and_reload, save_table
from wordbond.sources.text_layouts import (
    counts_lines,
    pair_stats_lines,
    read_lines,
    read_report_text,
    write_lines,
    write_report_lines,
)
from wordbond.sources.versions import replace_table, write_version


def saved_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.read_table(spark, tables_dir, "saved_stages")


def log_steps(runs: DataFrame, path: str, step: str, status: str, message: str | None = None) -> None:
    """Append one step event per run (``runs`` has ``run_id`` and ``lang``) in a single write."""
    now = F.current_timestamp().cast("timestamp_ntz")
    events = runs.select(
        F.xxhash64(F.lit(uuid.uuid4().hex), "run_id").alias("event_id"),
        "run_id",
        "lang",
        F.lit(step).alias("step"),
        F.lit(status).alias("status"),
        now.alias("logged_at"),
        F.lit(message).cast("string").alias("message"),
    )
    events.write.mode("append").parquet(path)


def _runs_of(spark: SparkSession, tables_dir: str, run_ids: DataFrame) -> DataFrame:
    """Run ids with their language from the step log (NULL when the run was never logged)."""
    log = corpus.read_table(spark, tables_dir, "step_log").select("run_id", "lang").distinct()
    return run_ids.distinct().join(log, "run_id", "left")


def run_logged_steps(spark: SparkSession, tables_dir: str, run_ids: DataFrame, log_path: str,
                     steps: list[tuple[str, object]]) -> None:
    """Run each ``(step, action)`` for all runs at once, logging started/succeeded/failed."""
    runs = _runs_of(spark, tables_dir, run_ids)
    for step, action in steps:
        log_steps(runs, log_path, step, "started")
        try:
            action()
        except Exception as exc:
            log_steps(runs, log_path, step, "failed", f"{type(exc).__name__}: {exc}")
            raise
        log_steps(runs, log_path, step, "succeeded")


# ---- readers --------------------------------------------------------------------------------------

def read_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved counting stages: counts per run, kind, decade and n-gram.

    The number of lines skipped per run is saved beside them, as ``skipped``.
    """
    saved = saved_stages(spark, tables_dir)
    skipped = stages.skipped_lines(saved.where(F.col("stage") == "counts"))
    save_table(skipped, f"{work_dir(spark, 'read_counts')}/skipped")
    return stages.read_counts(saved)


def read_pairs_c1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved first-count stages: pair, word and total lines."""
    return stages.read_pairs_c1(saved_stages(spark, tables_dir))


def read_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pair-statistics stages."""
    return stages.read_pair_stats(saved_stages(spark, tables_dir))


def stage_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved lines that do not parse in their stage's layout, written to a folder per run."""
    bad = stages.stage_quarantine(saved_stages(spark, tables_dir))
    return save_and_reload(bad, f"{work_dir(spark, 'stage_quarantine')}/quarantine", partition_by=["run_id"])


def inconsistent_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pair statistics whose counts cannot come from one corpus, with the reason."""
    return stages.inconsistent_pair_stats(read_pair_stats(spark, tables_dir))


# ---- stage jobs on saved lines ------------------------------------------------------------------

def first_count_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first-count job on saved counts, written as text folders per run and read back."""
    path = f"{work_dir(spark, 'first_count_stage')}/pairs_c1"
    rows = _parsed(spark, read_counts(spark, tables_dir), "first_count_stage")
    write_lines(resume.first_count_lines(rows), path, ("run_id",))
    return read_lines(spark, path, ("run_id",))


def second_count_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second-count job on saved first counts, written as text folders per run and read back."""
    path = f"{work_dir(spark, 'second_count_stage')}/pair_stats"
    rows = _parsed(spark, read_pairs_c1(spark, tables_dir), "second_count_stage")
    write_lines(resume.second_count_lines(rows), path, ("run_id",))
    return read_lines(spark, path, ("run_id",))


def score_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy scoring step on saved pair statistics: one report folder per run and decade."""
    ranked = resume.score_lines(read_pair_stats(spark, tables_dir).drop("line_id"))
    path = f"{work_dir(spark, 'score_stage')}/report"
    write_report_lines(ranked, path, ["run_id", "decade"])
    return read_report_text(spark, path, ["run_id", "decade"])


# ---- resuming stopped runs ----------------------------------------------------------------------

def _finish(spark: SparkSession, tables_dir: str, name: str, ranked: DataFrame,
            remaining: list[tuple[str, object]], run_ids: DataFrame) -> DataFrame:
    """Write the remaining stages and the report of every run, logging each step."""
    out = work_dir(spark, name)
    report_path = f"{out}/report"

    def write_report() -> None:
        ranked.write.mode("errorifexists").partitionBy("run_id", "decade").parquet(report_path)

    steps = [(step, (lambda fn=fn, step=step: fn(f"{out}/{step}"))) for step, fn in remaining]
    run_logged_steps(spark, tables_dir, run_ids, f"{out}/step_log", [*steps, ("score", write_report)])
    return spark.read.schema(ranked.schema).parquet(report_path).select(*resume.RESUME_COLUMNS)


def _parsed(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Parsed stage rows saved once, so the joins and writes that follow never re-parse lines."""
    return save_and_reload(rows, f"{work_dir(spark, name)}/parsed")


def resume_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish runs that stopped after counting: first and second counts, then the report."""
    counts_rows = _parsed(spark, read_counts(spark, tables_dir), "resume_from_counts")
    pairs_c1 = resume.first_count_lines(counts_rows)
    stats = resume.stats_from_counts(counts_rows)
    ranked = resume.rank_run_pairs(stats)
    remaining = [
        ("first_count", lambda p: write_lines(pairs_c1, p, ("run_id",))),
        ("second_count", lambda p: write_lines(pair_stats_lines(stats), p, ("run_id",))),
    ]
    return _finish(spark, tables_dir, "resume_from_counts", ranked, remaining, counts_rows.select("run_id"))


def resume_from_pairs_c1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish runs that stopped after attaching first-word counts."""
    rows = _parsed(spark, read_pairs_c1(spark, tables_dir), "resume_from_pairs_c1")
    ranked = resume.rank_run_pairs(resume.stats_from_pairs_c1(rows).drop("line_id"))
    remaining = [("second_count", lambda p: write_lines(resume.second_count_lines(rows), p, ("run_id",)))]
    return _finish(spark, tables_dir, "resume_from_pairs_c1", ranked, remaining, rows.select("run_id"))


def resume_from_pair_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finish runs that stopped before scoring."""
    rows = _parsed(spark, read_pair_stats(spark, tables_dir), "resume_from_pair_stats")
    ranked = resume.rank_run_pairs(rows.drop("line_id"))
    return _finish(spark, tables_dir, "resume_from_pair_stats", ranked, [], rows.select("run_id"))


# ---- stage writers --------------------------------------------------------------------------------

def write_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hebrew counts and totals written in the counts text layout and read back as lines."""
    path = f"{work_dir(spark, 'write_stage')}/counts"
    write_lines(counts_lines(count_stage_rows(spark, tables_dir, "heb")), path)
    return spark.read.option("lineSep", "\n").text(path).select("value")


def write_stage_parquet(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """English counting results saved as a decade-partitioned table and read back unchanged."""
    path = out_path or f"{work_dir(spark, 'write_stage_parquet')}/counts"
    return replace_table(count_stage_rows(spark, tables_dir, "eng"), path, ["decade"])


def convert_lines(raw: DataFrame, out_path: str) -> DataFrame:
    """Convert corpus lines to typed records partitioned by language and decade, malformed lines set aside.

    ``records`` and ``quarantine`` are two folders of one version of ``out_path``, so converting again replaces both
    at once, and only when both are complete.
    """
    spark = raw.sparkSession
    # Contiguous ranges give every language and decade few files, and split a large decade over several tasks.
    records = corpus.load_ngram_records(raw).repartitionByRange("lang", "decade", "line_id")

    def write(folder: str) -> None:
        save_table(corpus.malformed_lines(raw), f"{folder}/quarantine", ["lang"])
        save_table(records, f"{folder}/records", ["lang", "decade"])

    return load_table(spark, f"{write_version(spark, out_path, write)}/records", records)


def convert_corpus(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """The raw corpus as typed records partitioned by language and decade."""
    return convert_lines(lines(spark, tables_dir), out_path or f"{work_dir(spark, 'convert_corpus')}/corpus")

