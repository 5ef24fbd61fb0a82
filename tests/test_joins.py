"""Lookup joins: broadcast and shuffled give the same rows, a frequent word included."""

from __future__ import annotations

from pyspark.sql import functions as F

from wordbond.operators.joins import lookup_join
from wordbond.sources.tables import save_and_reload


def _pairs(spark):
    # One hot first word with many pairs, some cold words, and pairs whose word has no count.
    hot = spark.range(5000).select(F.lit("eng").alias("lang"), F.lit(1990).alias("decade"),
                                   F.lit("The").alias("w1"), F.concat(F.lit("x"), F.col("id").cast("string")).alias("w2"),
                                   (F.col("id") % 7 + 1).alias("c12"))
    cold = spark.range(300).select(F.lit("eng").alias("lang"), (1900 + F.col("id") % 5 * 10).cast("int").alias("decade"),
                                   F.concat(F.lit("w"), (F.col("id") % 40).cast("string")).alias("w1"),
                                   F.concat(F.lit("y"), F.col("id").cast("string")).alias("w2"),
                                   F.lit(2).cast("bigint").alias("c12"))
    return hot.unionByName(cold)


def _words(spark):
    hot = spark.range(1).select(F.lit("eng").alias("lang"), F.lit(1990).alias("decade"), F.lit("The").alias("w1"),
                                F.lit(99999).cast("bigint").alias("c1"))
    cold = spark.range(200).select(F.lit("eng").alias("lang"), (1900 + F.col("id") % 5 * 10).cast("int").alias("decade"),
                                   F.concat(F.lit("w"), (F.col("id") % 30).cast("string")).alias("w1"),
                                   (F.col("id") + 10).alias("c1")).dropDuplicates(["lang", "decade", "w1"])
    return hot.unionByName(cold)


def _rows(df):
    return sorted(tuple(r) for r in df.select("lang", "decade", "w1", "w2", "c12", "c1").collect())


def test_shuffled_join_matches_broadcast_and_reads_once(spark, scratch_dir):
    pairs = save_and_reload(_pairs(spark), f"{scratch_dir}/pairs")
    words = save_and_reload(_words(spark), f"{scratch_dir}/words")
    keys = ["lang", "decade", "w1"]
    broadcast = _rows(lookup_join(pairs, words, keys))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_join(pairs, words, keys)
        shuffled = _rows(joined)
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert shuffled == broadcast
    assert sum(1 for r in shuffled if r[2] == "The") == 5000
    assert plan.count("FileScan") == 2 and "Broadcast" not in plan
