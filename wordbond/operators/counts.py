"""Counting n-grams per decade, and the relations derived from the counts.

``counts`` holds one row per (lang, decade, w1, w2) with the summed occurrences; ``w2`` is NULL for
a one-word n-gram.  Word counts ``c1``/``c2`` and the decade size ``n`` come from the one-word
rows only, after stop words are gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["lang", "decade", "w1", "w2"]


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per ``line_id``, keeping only the columns counting needs.

    Copies of a line are identical rows, so a ``distinct`` over the projected columns merges them.
    It plans as a hash aggregate, partial in every map task and final after the shuffle, with no
    sort; a line delivered many times costs one row per task.  (A key-only ``dropDuplicates``
    would keep ``first`` values of string columns, which Spark can only aggregate by sorting.)
    """
    return records.select("line_id", "lang", "decade", "w1", "w2", "occurrences").distinct()


def count_ngrams(records: DataFrame) -> DataFrame:
    """Sum occurrences per (lang, decade, w1, w2); word order matters; NULL ``w2`` groups together.

    ``records`` must already hold each line once (see :func:`dedupe_records`).  The sum is
    partial in every map task, then final, so a frequent n-gram never gathers its raw rows in one
    task.  BIGINT sums are exact; under ANSI mode an overflow fails instead of wrapping.
    """
    return records.groupBy(*KEY).agg(F.sum("occurrences").alias("cnt"))


def unigram_counts(counts: DataFrame) -> DataFrame:
    """Word counts: the one-word rows of ``counts`` as (lang, decade, word, cnt)."""
    return counts.where(F.col("w2").isNull()).select("lang", "decade", F.col("w1").alias("word"), "cnt")


def bigram_counts(counts: DataFrame) -> DataFrame:
    """Pair counts: the two-word rows of ``counts`` as (lang, decade, w1, w2, c12)."""
    return counts.where(F.col("w2").isNotNull()).select("lang", "decade", "w1", "w2", F.col("cnt").alias("c12"))


def decade_totals(unigrams: DataFrame) -> DataFrame:
    """Corpus size ``n`` per (lang, decade): summed occurrences of kept one-word records."""
    return unigrams.groupBy("lang", "decade").agg(F.sum("cnt").alias("n"))


def decade_buckets(records: DataFrame) -> DataFrame:
    """Valid records and occurrences per (lang, decade, year); ``records`` holds each line once."""
    return records.groupBy("lang", "decade", "year").agg(
        F.count(F.lit(1)).alias("records"), F.sum("occurrences").alias("occurrences")
    )


def count_stage_rows(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The counting stage as one table: ``kind`` 'ngram' rows plus one 'total' row per decade."""
    ngrams = counts.select(F.lit("ngram").alias("kind"), "decade", "w1", "w2", "cnt")
    total_rows = totals.select(
        F.lit("total").alias("kind"),
        "decade",
        F.lit(None).cast("string").alias("w1"),
        F.lit(None).cast("string").alias("w2"),
        F.col("n").alias("cnt"),
    )
    return ngrams.unionByName(total_rows)


def decade_vocabulary(unigrams: DataFrame, bigrams: DataFrame, totals: DataFrame) -> DataFrame:
    """Per (lang, decade): distinct words, distinct pairs, corpus size and pair occurrences."""
    words = unigrams.groupBy("lang", "decade").agg(F.count(F.lit(1)).alias("words"))
    pairs = bigrams.groupBy("lang", "decade").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("c12").alias("pair_occurrences")
    )
    keyed = words.join(pairs, ["lang", "decade"], "full_outer").join(totals, ["lang", "decade"], "left")
    return keyed.select(
        "lang",
        "decade",
        F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("pair_occurrences", F.lit(0)).cast("bigint").alias("pair_occurrences"),
    )
