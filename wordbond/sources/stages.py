"""Reading saved stage lines left by runs that stopped.

The input is a table of text lines ``(line_id, run_id, stage, value)``; ``stage`` names the layout
(``counts``, ``pairs_c1`` or ``pair_stats``).  Copies of a line share its ``line_id`` and are
read once.  Lines that do not parse in their stage's layout are skipped by the readers and can be
set aside with :func:`stage_quarantine`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.sources.text_layouts import parse_counts_lines, parse_pair_stats_lines, parse_pairs_c1_lines

STAGES = ("counts", "pairs_c1", "pair_stats")


def stage_lines(saved: DataFrame, stage: str) -> DataFrame:
    """Lines of one stage, one per ``line_id``; the stage filter reaches the Parquet scan."""
    return saved.where(F.col("stage") == stage).distinct()


def sum_counts(lines: DataFrame) -> DataFrame:
    """Counts per (run_id, kind, decade, w1, w2); partial counts of a key split over lines add up.

    ``kind`` is 'total' (``w1``/``w2`` NULL), 'word' (``w2`` NULL) or 'pair'.
    """
    valid = parse_counts_lines(lines).where("valid")
    return valid.groupBy("run_id", "kind", "decade", "w1", "w2").agg(F.sum("cnt").alias("cnt"))


def parse_pairs_c1(lines: DataFrame) -> DataFrame:
    """One row per valid pairs_c1 line: pair (``w1, w2, c1, c12``), word (``w2, cnt``) or total (``n``)."""
    valid = parse_pairs_c1_lines(lines).where("valid")
    return valid.select("line_id", "run_id", "kind", "decade", "w1", "w2", "c1", "c12", "cnt", "n")


def parse_pair_stats(lines: DataFrame) -> DataFrame:
    """One row per valid pair_stats line; inconsistent counts are kept as written."""
    valid = parse_pair_stats_lines(lines).where("valid")
    return valid.select("line_id", "run_id", "decade", "w1", "w2", "c1", "c2", "c12", "n")


def read_counts(saved: DataFrame) -> DataFrame:
    """Counts of every run that saved its counting step."""
    return sum_counts(stage_lines(saved, "counts"))


def read_pairs_c1(saved: DataFrame) -> DataFrame:
    """Pair, word and total lines of every run that saved its first-count step."""
    return parse_pairs_c1(stage_lines(saved, "pairs_c1"))


def read_pair_stats(saved: DataFrame) -> DataFrame:
    """Pair statistics of every run that saved its second-count step."""
    return parse_pair_stats(stage_lines(saved, "pair_stats"))


def skipped_lines(saved: DataFrame) -> DataFrame:
    """Number of distinct lines per run and stage that do not parse in their layout."""
    return stage_quarantine(saved).groupBy("run_id", "stage").agg(F.count(F.lit(1)).alias("skipped"))


def stage_quarantine(saved: DataFrame) -> DataFrame:
    """Lines that are not valid in their stage's layout (or name no known stage)."""
    one_each = saved.distinct()
    cols = ["line_id", "run_id", "stage", "value"]
    bad_counts = parse_counts_lines(one_each.where(F.col("stage") == "counts")).where(~F.col("valid"))
    bad_pairs = parse_pairs_c1_lines(one_each.where(F.col("stage") == "pairs_c1")).where(~F.col("valid"))
    bad_stats = parse_pair_stats_lines(one_each.where(F.col("stage") == "pair_stats")).where(~F.col("valid"))
    unknown = one_each.where(~F.col("stage").isin(*STAGES))
    return (
        bad_counts.select(*cols)
        .unionByName(bad_pairs.select(*cols))
        .unionByName(bad_stats.select(*cols))
        .unionByName(unknown.select(*cols))
    )


# Checks of saved pair statistics, in the order they are reported.
INCONSISTENCY_CHECKS = (
    ("c12>c1", "c12 > c1"),
    ("c12>c2", "c12 > c2"),
    ("c1>=n", "c1 >= n"),
    ("c1=0", "c1 = 0"),
    ("union>n", "c2 - c12 > n - c1"),
)


def inconsistent_pair_stats(pair_stats: DataFrame) -> DataFrame:
    """Rows whose counts cannot come from one corpus, with the first failing check."""
    reason = None
    for name, check in INCONSISTENCY_CHECKS:
        failed = F.expr(check)
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    flagged = pair_stats.withColumn("reason", reason)
    return flagged.where(F.col("reason").isNotNull()).select("line_id", "run_id", "decade", "w1", "w2", "reason")
