"""Many-to-one lookups that attach word counts and decade totals to pairs.

Each lookup side has one row per key, while a frequent first word (``The``) can own a large share of
a decade's pairs.  All lookups are plain inner joins, each reading both sides once: Spark broadcasts a lookup
side whose size allows it, and adaptive execution splits the partition of a frequent word otherwise.  A pair whose
word has no count is dropped, and no join adds rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(facts: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join ``facts`` to a lookup relation that has one row per ``keys``."""
    return facts.join(lookup, list(keys), "inner")


def attach_first_count(bigrams: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Add ``c1``, the count of ``w1`` in the same language and decade."""
    first = unigrams.select("lang", "decade", F.col("word").alias("w1"), F.col("cnt").alias("c1"))
    return lookup_join(bigrams, first, ["lang", "decade", "w1"])


def attach_second_count(pairs: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Add ``c2``, the count of ``w2`` in the same language and decade."""
    second = unigrams.select("lang", "decade", F.col("word").alias("w2"), F.col("cnt").alias("c2"))
    return lookup_join(pairs, second, ["lang", "decade", "w2"])


def attach_total(pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``n``, the corpus size of the pair's language and decade."""
    return lookup_join(pairs, totals.select("lang", "decade", "n"), ["lang", "decade"])


def assemble_pair_stats(bigrams: DataFrame, unigrams: DataFrame, totals: DataFrame) -> DataFrame:
    """The four counts the score needs, per pair and decade: ``c1, c2, c12, n``."""
    with_c1 = attach_first_count(bigrams, unigrams)
    with_c2 = attach_second_count(with_c1, unigrams)
    stats = attach_total(with_c2, totals)
    return stats.select("lang", "decade", "w1", "w2", "c1", "c2", "c12", "n")
