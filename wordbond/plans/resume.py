"""Finishing stopped runs from their saved stages, and the three stage jobs on saved lines.

A stopped run left the text lines of its last finished stage.  Resuming rebuilds the missing
counts with key joins (never by relying on line order), scores the pairs and ranks them per run
and decade.  All runs are processed together in one distributed plan keyed by ``run_id``; each
run's outputs are written one folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.operators.joins import lookup_join
from wordbond.operators.ranking import top_by_score
from wordbond.operators.scoring import drop_undefined_scores, label_pairs, score_pairs
from wordbond.sources.text_layouts import java_double, pair_stats_lines, pairs_c1_lines

RESUME_COLUMNS = ["run_id", "decade", "rank", "w1", "w2", "phrase", "c1", "c2", "c12", "n", "log_lambda", "g2"]
RUN_TIES = ("w1", "w2", "c1", "c2", "c12")


def stats_from_counts(counts_rows: DataFrame) -> DataFrame:
    """Pair statistics of saved counts: both words need word rows and the decade a total."""
    return second_count_rows(first_count_rows(counts_rows)[0], counts_rows)


def second_count_rows(with_c1: DataFrame, counts_rows: DataFrame) -> DataFrame:
    """Pair statistics from pairs with ``c1`` and the saved counts they came from."""
    words, totals = (counts_rows.where(F.col("kind") == kind) for kind in ("word", "total"))
    second = words.select("run_id", "decade", F.col("w1").alias("w2"), F.col("cnt").alias("c2"))
    totals = totals.select("run_id", "decade", F.col("cnt").alias("n"))
    with_c2 = lookup_join(with_c1, second, ["run_id", "decade", "w2"])
    stats = lookup_join(with_c2, totals, ["run_id", "decade"])
    return stats.select("run_id", "decade", "w1", "w2", "c1", "c2", "c12", "n")


def first_count_rows(counts_rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(pairs with ``c1``, word rows, totals) of saved counts, as the next stage holds them."""
    pairs = counts_rows.where(F.col("kind") == "pair").select("run_id", "decade", "w1", "w2", F.col("cnt").alias("c12"))
    words = counts_rows.where(F.col("kind") == "word").select("run_id", "decade", F.col("w1").alias("word"), "cnt")
    totals = counts_rows.where(F.col("kind") == "total").select("run_id", "decade", F.col("cnt").alias("n"))
    first = words.select("run_id", "decade", F.col("word").alias("w1"), F.col("cnt").alias("c1"))
    with_c1 = lookup_join(pairs, first, ["run_id", "decade", "w1"])
    return with_c1, words, totals


def _fail_on_separator(df: DataFrame, *columns: str) -> DataFrame:
    bad = F.lit(False)
    for c in columns:
        bad = bad | F.coalesce(F.col(c).contains(", "), F.lit(False))
    guard = F.when(bad, F.raise_error(F.lit("a word containing ', ' cannot be written"))).otherwise(F.lit(True))
    return df.where(guard)


def first_count_lines(counts_rows: DataFrame) -> DataFrame:
    """pairs_c1 lines ``(run_id, value)`` from saved counts; fails on ', ' inside a word.

    A saved row ``*`` is a total, so the word ``*`` never has a count and pairs with it are dropped.
    """
    pairs, words, totals = first_count_rows(counts_rows)
    pairs = pairs.where("w1 <> '*' and w2 <> '*'")
    pairs = _fail_on_separator(pairs, "w1", "w2")
    words = _fail_on_separator(words, "word")
    return pairs_c1_lines(pairs.select("run_id", "decade", "w1", "w2", "c1", "c12"), words, totals)


def stats_from_pairs_c1(rows: DataFrame) -> DataFrame:
    """Pair statistics of saved pairs_c1 lines; each pair line gives its own row."""
    pairs = rows.where(F.col("kind") == "pair").select("line_id", "run_id", "decade", "w1", "w2", "c1", "c12")
    words = (
        rows.where(F.col("kind") == "word")
        .groupBy("run_id", "decade", "w2")
        .agg(F.sum("cnt").alias("c2"))
    )
    totals = rows.where(F.col("kind") == "total").groupBy("run_id", "decade").agg(F.sum("n").alias("n"))
    with_c2 = lookup_join(pairs, words, ["run_id", "decade", "w2"])
    stats = lookup_join(with_c2, totals, ["run_id", "decade"])
    return stats.select("line_id", "run_id", "decade", "w1", "w2", "c1", "c2", "c12", "n")


def second_count_lines(rows: DataFrame) -> DataFrame:
    """pair_stats lines ``(run_id, value)`` from saved pairs_c1 lines (repeats kept)."""
    return pair_stats_lines(stats_from_pairs_c1(rows).drop("line_id"))


def rank_run_pairs(stats: DataFrame, k: int = 100) -> DataFrame:
    """Stable scores, undefined dropped, top ``k`` per (run_id, decade) by G^2, ties by counts."""
    scored = label_pairs(drop_undefined_scores(score_pairs(stats, "stable")))
    ranked = top_by_score(scored, "g2", k, groups=("run_id", "decade"), tie_breakers=RUN_TIES)
    return ranked.select(*RESUME_COLUMNS)


def score_lines(stats: DataFrame, k: int = 100) -> DataFrame:
    """The legacy scoring step on saved pair statistics: direct scores, NaN and undefined dropped,
    the ``k`` largest log_lambda per (run_id, decade), as report lines."""
    scored = score_pairs(stats, "direct", with_kind=True).where(F.col("kind").isin("finite", "-inf", "+inf"))
    ranked = top_by_score(label_pairs(scored), "log_lambda", k, groups=("run_id", "decade"), tie_breakers=RUN_TIES)
    value = F.concat(
        F.col("decade").cast("string"), F.lit("\t"), F.col("phrase"), F.lit(" : "), java_double(F.col("log_lambda"))
    )
    return ranked.select("run_id", "decade", "rank", "phrase", "log_lambda", value.alias("value"))


def resume_from_counts(counts_rows: DataFrame) -> DataFrame:
    """Ranked pairs of runs that stopped after counting, from :func:`stages.read_counts` rows."""
    return rank_run_pairs(stats_from_counts(counts_rows))


def resume_from_pairs_c1(rows: DataFrame) -> DataFrame:
    """Ranked pairs of runs that stopped after first counts, from :func:`stages.read_pairs_c1` rows."""
    return rank_run_pairs(stats_from_pairs_c1(rows).drop("line_id"))


def resume_from_pair_stats(rows: DataFrame) -> DataFrame:
    """Ranked pairs of runs that stopped before scoring, from :func:`stages.read_pair_stats` rows."""
    return rank_run_pairs(rows.drop("line_id"))


__all__ = [
    "first_count_lines",
    "rank_run_pairs",
    "resume_from_counts",
    "resume_from_pair_stats",
    "resume_from_pairs_c1",
    "score_lines",
    "second_count_lines",
    "stats_from_counts",
    "stats_from_pairs_c1",
]
