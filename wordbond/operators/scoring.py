"""Scoring pairs with the log-likelihood ratio, and the filters that follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordbond.functions import llr
from wordbond.functions.columns import computed_once

ARITHMETICS = ("stable", "direct")


def score_pairs(pair_stats: DataFrame, arithmetic: str = "stable", with_kind: bool = False) -> DataFrame:
    """Add ``log_lambda`` and ``g2 = -2 log_lambda`` (and ``kind`` when asked).

    ``arithmetic="stable"`` never underflows; ``"direct"`` reproduces the legacy IEEE
    arithmetic, NaN and -Infinity included.  Undefined scores (inconsistent counts) are NULL.
    """
    c1, c2, c12, n = (F.col(c) for c in ("c1", "c2", "c12", "n"))
    if arithmetic == "stable":
        log_lambda = llr.log_lambda_stable(c1, c2, c12, n)
    elif arithmetic == "direct":
        log_lambda = llr.log_lambda_direct(c1, c2, c12, n)
    else:
        raise ValueError(f"arithmetic must be one of {ARITHMETICS}")
    scored = computed_once(pair_stats, log_lambda=log_lambda).withColumn("g2", llr.g2_of(F.col("log_lambda")))
    if with_kind:
        scored = scored.withColumn("kind", llr.score_kind(F.col("log_lambda")))
    return scored


def drop_undefined_scores(scored: DataFrame, column: str = "log_lambda") -> DataFrame:
    """Keep rows whose score is a number: NULL and NaN go, infinite scores stay."""
    score = F.col(column)
    return scored.where(score.isNotNull() & ~F.isnan(score))


def label_pairs(scored: DataFrame) -> DataFrame:
    """Add the display phrase ``w1 w2`` (one space, bytes unchanged)."""
    return scored.withColumn("phrase", F.concat_ws(" ", "w1", "w2"))
