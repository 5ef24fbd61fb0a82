"""Stop-word filtering of n-gram records.

A one-word record is dropped when its word is a stop word; a two-word record when either word is.
Words are compared byte for byte: no case folding, trimming or Unicode normalisation, so with the
English preset ``the`` goes while ``The`` stays.

Two presets ship with the library as plain word lists (``wordbond/data``): English, 319 lower-case
words without punctuation, and Hebrew, 150 entries including punctuation, ``1`` and ``*``.  A list
kept in a table can be used instead.

The filter is two left anti-joins (on ``w1`` and on ``w2``) against the stop list.  A list of
known, bounded size (a preset, or a table list whose count is checked) is broadcast, so the
records are never shuffled; a NULL ``w2`` matches nothing and the record stays.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import lru_cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.sources.corpus import LANGUAGE_ALIASES, corpus_language


@lru_cache(maxsize=None)
def preset(lang: str) -> tuple[str, ...]:
    """The preset stop list of a language (``eng``/``en`` or ``heb``/``he``), in file order."""
    folder = corpus_language(lang)
    text = resources.files("wordbond.data").joinpath(f"stop_words_{folder}.txt").read_text("utf-8")
    return tuple(text.split("\n")[:-1])


def word_table(spark: SparkSession, words: Collection[str], lang: str | None = None) -> DataFrame:
    """A small ``word`` (and ``lang``) DataFrame of literal words, built without Python workers."""
    fields = [F.lit(w).alias("word") for w in dict.fromkeys(words)]
    if lang is None:
        rows = F.array(*[F.struct(f) for f in fields])
    else:
        rows = F.array(*[F.struct(F.lit(lang).alias("lang"), f) for f in fields])
    return spark.range(1).select(F.inline(rows))


def preset_table(spark: SparkSession) -> DataFrame:
    """Both presets as one ``(lang, word)`` table (469 rows)."""
    folders = sorted(set(LANGUAGE_ALIASES.values()))
    out = word_table(spark, preset(folders[0]), folders[0])
    for folder in folders[1:]:
        out = out.unionByName(word_table(spark, preset(folder), folder))
    return out


def _anti(records: DataFrame, stops: DataFrame, keys: list[str], broadcast: bool) -> DataFrame:
    side = F.broadcast(stops) if broadcast else stops
    first = side.select(*[c for c in keys if c != "word"], F.col("word").alias("w1"))
    second = side.select(*[c for c in keys if c != "word"], F.col("word").alias("w2"))
    k1 = [("w1" if c == "word" else c) for c in keys]
    k2 = [("w2" if c == "word" else c) for c in keys]
    return records.join(first, k1, "left_anti").join(second, k2, "left_anti").select(*records.columns)


def drop_stop_words(records: DataFrame, words: Collection[str] | DataFrame) -> DataFrame:
    """Drop records whose ``w1`` or ``w2`` is a stop word.

    ``words`` is a collection of words or a DataFrame whose first column holds the words, which
    Spark broadcasts or shuffles depending on its size.
    """
    spark = records.sparkSession
    if isinstance(words, DataFrame):
        listed = words.select(F.col(words.columns[0]).alias("word")).where(F.col("word").isNotNull()).distinct()
        return _anti(records, listed, ["word"], False)
    if not words:
        return records
    return _anti(records, word_table(spark, words), ["word"], True)


def drop_preset_stop_words(records: DataFrame) -> DataFrame:
    """Apply each record's own language preset; records of a language without one are dropped."""
    known = sorted(set(LANGUAGE_ALIASES.values()))
    scoped = records.where(F.col("lang").isin(known))
    return _anti(scoped, preset_table(records.sparkSession), ["lang", "word"], True)


def stop_words_from_table(stop_terms: DataFrame, lang: str) -> DataFrame:
    """Words of a stop-list table for one language, one row per distinct word.

    Entries count when their ``lang`` names the language in any letter case (``eng``/``en`` or
    ``heb``/``he``); NULL languages and NULL or empty words are ignored; words are not trimmed.
    """
    folder = corpus_language(lang)
    names = [alias for alias, target in LANGUAGE_ALIASES.items() if target == folder]
    return (
        stop_terms.where(F.lower(F.col("lang")).isin(names))
        .where(F.col("word").isNotNull() & (F.col("word") != ""))
        .select("word")
        .distinct()
    )
