"""Top-k per group and report ordering.

Ranking uses ``row_number`` with a literal limit, which Spark plans as a partial
``WindowGroupLimit`` in every map task before the shuffle: each task sends at most ``k`` rows
per group, so a decade holding a third of all pairs still moves only ``k`` rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding half-up to this many decimals; ties go to w1, then w2.
SCORE_DECIMALS = 6


def score_order(score: str) -> Column:
    """Descending order on a score rounded half-up, with -0.0 folded into 0.0."""
    return (F.round(F.col(score), SCORE_DECIMALS) + F.lit(0.0)).desc()


def top_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    k: int = 100,
    rank_column: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``; ``rank`` runs 1..k.

    Rows tied at the cut are not added, so a group keeps ``min(k, rows)`` rows.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    return rows.withColumn(rank_column, F.row_number().over(window)).where(F.col(rank_column) <= k)


def top_by_score(rows: DataFrame, score: str = "g2", k: int = 100, groups: Sequence[str] = ("lang", "decade"),
                 tie_breakers: Sequence[str] = ("w1", "w2")) -> DataFrame:
    """The ``k`` highest-scoring pairs per group, ties broken by the given columns ascending.

    Strings compare in UTF-8 byte order.  ``score="g2"`` keeps the strongest associations;
    ``score="log_lambda"`` keeps the pairs closest to independence, as the legacy ranking does.
    """
    order = [score_order(score), *(F.col(c).asc() for c in tie_breakers)]
    return top_per_group(rows, list(groups), order, k)


def order_report(ranked: DataFrame, groups: Sequence[str] = ("decade",)) -> DataFrame:
    """Rows of a group together, in rank order within it; no order across groups.

    One hash exchange on the group keys, then a sort inside each partition: cheaper than a
    global sort and enough for a writer that emits one report folder per group.
    """
    return ranked.repartition(*groups).sortWithinPartitions(*groups, "rank")
