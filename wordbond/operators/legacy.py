"""Counts as the legacy four-step runs attached them, through sorted marker rows.

The legacy runs did not join on keys.  Each word ``w`` became a marker row ``(w, *)`` holding its
count, sorted ahead of the pairs starting with ``w``; a reducer remembered the last marker's count
and stamped it on every pair after it.  A second pass did the same with rows ``(*, w)`` sorted by
second word, and with the total row ``(*, *)``.  Keys were compared as Java strings (UTF-16 code
units), decade first, and the remembered values carried on across decades.  So a pair whose
word had no count, or whose second word sorts before ``*`` (``!``, ``(``...), borrowed the value
of the row before it.  This module reproduces that, to reconcile old outputs with exact counts.

The "remember the last marker" loop is a carry-forward over a global order.  It runs distributed:
rows are range-partitioned on the order, each partition takes its local last marker, the last
marker of every partition (one small row each) gives the value carried into the next partition,
and a broadcast join of that small table completes each row.  No partition ever holds more than
its range, however large a decade is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordbond.operators.counts import decade_totals, unigram_counts
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

STAR = "*"


def java_order(c: Column) -> Column:
    """A sort key that orders strings as Java's ``String.compareTo`` (UTF-16 code units)."""
    return F.encode(c, "UTF-16BE")


def carry_forward(rows: DataFrame, group: Sequence[str], order: Sequence[str], is_marker: Column,
                  value: Column, out: str, initial: int = 0) -> DataFrame:
    """Add ``out``: the ``value`` of the last marker row at or before each row in ``order``.

    Rows before the first marker of their ``group`` get ``initial``.
    """
    group, order = list(group), list(order)
    marked = rows.withColumns({"_is_marker": is_marker, "_marker_value": F.when(is_marker, value)})
    ranged = marked.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id())
    # Saved once: planned anew for each use, the ranges could be cut or numbered differently.
    ranged = save_and_reload(ranged, f"{work_dir(rows.sparkSession, 'carry_forward')}/ranged")
    local_w = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.last("_marker_value", ignorenulls=True).over(local_w))
    ends = (
        ranged.where("_is_marker")
        .groupBy("_part", *group)
        .agg(F.max_by("_marker_value", F.struct(*order)).alias("_end"))
    )
    parts = ranged.select("_part", *group).distinct().join(ends, ["_part", *group], "left")
    carry_w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.withColumn("_in", F.last("_end", ignorenulls=True).over(carry_w)).select("_part", *group, "_in")
    # One row per range partition and group: small and bounded by the partition count.
    joined = local.join(F.broadcast(carried), ["_part", *group], "left")
    result = F.coalesce(F.col("_local"), F.col("_in"), F.lit(initial).cast("bigint"))
    return joined.withColumn(out, result).drop("_is_marker", "_marker_value", "_part", "_local", "_in")


def legacy_marker_counts(counts: DataFrame) -> DataFrame:
    """Per pair: ``c1, c2, n`` as the marker rows assign them, beside the pair count ``c12``.

    ``counts`` is the counting stage (lang, decade, w1, w2, cnt).  Adds ``borrowed``: whether any
    of the three differs from the count found by key (a missing word counts as different).  The
    literal ``*`` token is taken as the legacy runs read it: a word row ``*`` is the total, a pair
    ``w *`` is a marker and a pair ``* w`` is passed through unchanged.
    """
    words = counts.where(F.col("w2").isNull() & (F.col("w1") != STAR))
    pairs = counts.where(F.col("w2").isNotNull())
    totals = decade_totals(unigram_counts(counts))
    # Rows of the first pass: (first, second, v_first, v_second, v_pair) as the mapper wrote them.
    null = F.lit(None).cast("bigint")
    first_pass = (
        words.select("lang", "decade", F.col("w1").alias("first"), F.lit(STAR).alias("second"),
                     F.col("cnt").alias("v_first"), null.alias("v_second"), null.alias("v_pair"))
        .unionByName(words.select("lang", "decade", F.lit(STAR).alias("first"), F.col("w1").alias("second"),
                                  null.alias("v_first"), F.col("cnt").alias("v_second"), null.alias("v_pair")))
        .unionByName(totals.select("lang", "decade", F.lit(STAR).alias("first"), F.lit(STAR).alias("second"),
                                   F.col("n").alias("v_first"), null.alias("v_second"), null.alias("v_pair")))
        .unionByName(pairs.select("lang", "decade", F.col("w1").alias("first"), F.col("w2").alias("second"),
                                  F.lit(-1).cast("bigint").alias("v_first"), F.lit(-1).cast("bigint").alias("v_second"),
                                  F.col("cnt").alias("v_pair")))
        .withColumns({"_f": java_order(F.col("first")), "_s": java_order(F.col("second"))})
    )
    # Pass one, sorted by (decade, first, second): (w, *) rows set the first-word count.
    c1_marker = (F.col("second") == STAR) & (F.col("first") != STAR)
    one = carry_forward(first_pass, ["lang"], ["decade", "_f", "_s", "v_pair"], c1_marker,
                        F.col("v_first"), "_c1")
    one = one.where(~c1_marker).withColumn(
        "v_first", F.when(F.col("first") != STAR, F.col("_c1")).otherwise(F.col("v_first"))
    ).drop("_c1")
    # Pass two, sorted by (decade, second, first): (*, w) rows set c2, (*, *) sets n.
    order = ["decade", "_s", "_f", "v_pair"]
    word_marker = (F.col("first") == STAR) & (F.col("second") != STAR)
    total_marker = (F.col("first") == STAR) & (F.col("second") == STAR)
    two = carry_forward(one, ["lang"], order, word_marker, F.col("v_second"), "_c2")
    two = carry_forward(two, ["lang"], order, total_marker, F.col("v_first"), "_n")
    legacy = two.where(F.col("first") != STAR).select(
        "lang", "decade", F.col("first").alias("w1"), F.col("second").alias("w2"),
        F.col("v_first").alias("c1"), F.col("_c2").alias("c2"), F.col("v_pair").alias("c12"), F.col("_n").alias("n"),
    )
    exact_first = words.select("lang", "decade", F.col("w1"), F.col("cnt").alias("_x1"))
    exact_second = words.select("lang", "decade", F.col("w1").alias("w2"), F.col("cnt").alias("_x2"))
    checked = (
        legacy.join(exact_first, ["lang", "decade", "w1"], "left")
        .join(exact_second, ["lang", "decade", "w2"], "left")
        .join(totals.withColumnRenamed("n", "_xn"), ["lang", "decade"], "left")
    )
    differs = (
        F.col("_x1").isNull() | F.col("_x2").isNull()
        | (F.col("c1") != F.col("_x1")) | (F.col("c2") != F.col("_x2")) | (F.col("n") != F.col("_xn"))
    )
    return checked.select("lang", "decade", "w1", "w2", "c1", "c2", "c12", "n", F.coalesce(differs, F.lit(True)).alias("borrowed"))
