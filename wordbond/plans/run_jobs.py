"""Jobs over launched runs: status from the step log, restarts, and launching a new run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond import schemas
from wordbond.operators.counts import bigram_counts, decade_totals, unigram_counts
from wordbond.operators.joins import attach_first_count, attach_second_count, attach_total
from wordbond.operators.ranking import order_report
from wordbond.plans import collocations as coll
from wordbond.plans import resume, steps
from wordbond.plans.corpus_jobs import lines
from wordbond.plans.stage_jobs import saved_stages
from wordbond.session import work_dir
from wordbond.sources import corpus, fs, stages
from wordbond.sources.tables import save_and_reload
from wordbond.sources.versions import current_folder, replace_table


def step_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.read_table(spark, tables_dir, "step_log")


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every step of every launched run."""
    return steps.run_status(step_log(spark, tables_dir))


def failed_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged step failure with its error text."""
    return steps.failed_steps(step_log(spark, tables_dir))


def restart_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run, the furthest succeeded step and the step a restart begins with."""
    return steps.restart_point(step_log(spark, tables_dir))


# Steps still to run after the furthest succeeded step, by that step (None: nothing succeeded).
REMAINING = {
    None: list(steps.STEPS),
    "count": ["first_count", "second_count", "score"],
    "first_count": ["second_count", "score"],
    "second_count": ["score"],
}


def _log_step(points: DataFrame, path: str, step: str, status: str, message: str | None = None) -> None:
    """One event for every run that still had to do ``step`` when it was restarted, in a single write."""
    after = [done for done, rest in REMAINING.items() if step in rest and done is not None]
    events = points.where(F.col("last_done").isNull() | F.col("last_done").isin(after)).select(
        F.xxhash64(F.lit(uuid.uuid4().hex), "run_id").alias("event_id"),
        "run_id",
        "lang",
        F.lit(step).alias("step"),
        F.lit(status).alias("status"),
        F.current_timestamp().cast("timestamp_ntz").alias("logged_at"),
        F.lit(message).cast("string").alias("message"),
    )
    events.write.mode("append").parquet(path)


def finish_stopped_runs(log: DataFrame, saved_lines: DataFrame, corpus_lines: DataFrame, out: str) -> DataFrame:
    """Restart every stopped run after its last succeeded step and finish it; returns the ranked pairs per run.

    All runs do a step together, each from what its own last step saved; runs without a succeeded step start from the
    corpus, which is counted once per language.  ``out`` gets one report folder per run and a ``step_log``
    that has every repeated step as started, then succeeded or failed.  The first failure stops all.
    """
    points = steps.restart_point(log).where(F.col("last_done").isNull() | (F.col("last_done") != "score"))
    points = save_and_reload(points, f"{out}/restart_points")
    fresh = points.where(F.col("last_done").isNull())
    languages = sorted({corpus.corpus_language(r["lang"]) for r in fresh.select("lang").distinct().collect() if r["lang"]})
    saved: dict[str, DataFrame] = {}

    def save(name: str, rows: DataFrame) -> None:
        saved[name] = save_and_reload(rows, f"{out}/{name}")

    def lines_of(done: str) -> DataFrame:
        return saved_lines.join(points.where(F.col("last_done") == done).select("run_id"), "run_id", "left_semi")

    def count() -> None:
        for lang in languages:
            save(f"{lang}_counts", coll.counts_of(coll.kept_records(corpus_lines, lang)))

    def first_count() -> None:
        for lang in languages:
            counts = saved[f"{lang}_counts"]
            save(f"{lang}_pairs_c1", attach_first_count(bigram_counts(counts), unigram_counts(counts)))
        save("counts", stages.read_counts(lines_of("count")))
        save("pairs_c1", resume.first_count_rows(saved["counts"])[0])

    def second_count() -> None:
        for lang in languages:
            unigrams = unigram_counts(saved[f"{lang}_counts"])
            stats = attach_total(attach_second_count(saved[f"{lang}_pairs_c1"], unigrams), decade_totals(unigrams))
            save(f"{lang}_pair_stats", stats.select(*schemas.PAIR_STATS.fieldNames()))
        resumed = resume.stats_from_pairs_c1(stages.read_pairs_c1(lines_of("first_count"))).drop("line_id")
        save("pair_stats", resume.second_count_rows(saved["pairs_c1"], saved["counts"]).unionByName(resumed))

    def score() -> None:
        resumed = stages.read_pair_stats(lines_of("second_count")).select(*saved["pair_stats"].columns)
        result = resume.rank_run_pairs(saved["pair_stats"].unionByName(resumed))
        names = F.create_map(*(F.lit(x) for name in corpus.LANGUAGE_ALIASES for x in (name, corpus.corpus_language(name))))
        runs = fresh.select("run_id", names[F.col("lang")].alias("lang"))
        for lang in languages:
            ranked = coll.rank_pairs(saved[f"{lang}_pair_stats"]).join(runs, "lang")
            result = result.unionByName(ranked.select(*resume.RESUME_COLUMNS))
        result.write.mode("errorifexists").partitionBy("run_id").parquet(f"{out}/report")
        saved["report"] = points.sparkSession.read.schema(result.schema).parquet(f"{out}/report")

    for step, action in {"count": count, "first_count": first_count, "second_count": second_count, "score": score}.items():
        _log_step(points, f"{out}/step_log", step, "started")
        try:
            action()
        except Exception as exc:
            _log_step(points, f"{out}/step_log", step, "failed", f"{type(exc).__name__}: {exc}")
            raise
        _log_step(points, f"{out}/step_log", step, "succeeded")
    return saved["report"].select(*resume.RESUME_COLUMNS)


def restart_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart every stopped run from its furthest saved stage and finish it."""
    return finish_stopped_runs(
        step_log(spark, tables_dir), saved_stages(spark, tables_dir), lines(spark, tables_dir), work_dir(spark, "restart_runs")
    )


# What each step of a launched run saves.
RUN_SCHEMAS = {
    "counts": schemas.COUNTS,
    "totals": "lang string, decade int, n bigint",
    "pairs_c1": "lang string, decade int, w1 string, w2 string, c12 bigint, c1 bigint",
    "pair_stats": schemas.PAIR_STATS,
    "report": schemas.REPORT,
}


def launch(lines_df: DataFrame, lang: str, out_dir: str, settings: coll.Settings = coll.Settings(),
           run_id: int | None = None) -> DataFrame:
    """Run counting, both count attachments and scoring in order, logging every step.

    Each step writes its output under ``out_dir`` (``counts`` and ``totals``, ``pairs_c1``, ``pair_stats``,
    ``report``) and logs ``started`` then ``succeeded`` or ``failed`` to ``out_dir/step_log``.
    The first failure stops the run and is raised.  An unknown language fails before any step.

    Launching again into the same ``out_dir`` continues after the last succeeded step: the steps before it are neither
    repeated nor logged again, and whatever a failed attempt left behind is ignored.
    """
    folder = corpus.corpus_language(lang)
    spark = lines_df.sparkSession
    log_path = f"{out_dir}/step_log"
    todo = list(steps.STEPS)
    if fs.exists(spark, log_path):
        point = steps.restart_point(spark.read.schema(schemas.STEP_LOG).parquet(log_path)).first()
        if point.lang != folder:
            raise ValueError(f"{out_dir} holds a run for {point.lang!r}, not {folder!r}")
        run_id = point.run_id
        todo = REMAINING.get(point.last_done, [])
    run_id = run_id if run_id is not None else uuid.uuid4().int >> 65
    log = steps.StepLogger(spark, log_path, run_id, folder)

    def saved(name: str) -> DataFrame:
        return spark.read.schema(RUN_SCHEMAS[name]).parquet(current_folder(spark, f"{out_dir}/{name}"))

    def count() -> None:
        counts = coll.counts_of(coll.kept_records(lines_df, folder, on_malformed=settings.on_malformed))
        counts = replace_table(counts, f"{out_dir}/counts")
        replace_table(decade_totals(unigram_counts(counts)), f"{out_dir}/totals")

    def first_count() -> None:
        counts = saved("counts")
        replace_table(attach_first_count(bigram_counts(counts), unigram_counts(counts)), f"{out_dir}/pairs_c1")

    def second_count() -> None:
        stats = attach_total(attach_second_count(saved("pairs_c1"), unigram_counts(saved("counts"))), saved("totals"))
        replace_table(stats.select(*schemas.PAIR_STATS.fieldNames()), f"{out_dir}/pair_stats")

    def score() -> None:
        ranked = coll.rank_pairs(saved("pair_stats"), settings)
        replace_table(order_report(coll.report_rows(ranked)), f"{out_dir}/report", ["decade"])

    actions = {"count": count, "first_count": first_count, "second_count": second_count, "score": score}
    for name in todo:
        log.run(name, actions[name])
    return saved("report").select(*schemas.REPORT_COLUMNS)


def launch_run(spark: SparkSession, tables_dir: str, lang: str = "eng") -> DataFrame:
    """Launch a full run for one language and return its report."""
    return launch(lines(spark, tables_dir), lang, work_dir(spark, "launch_run"))
