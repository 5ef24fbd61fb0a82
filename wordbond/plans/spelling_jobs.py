"""Words that are misspelt, misread by a scanner or written differently, and their usual form."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wordbond.plans.corpus_jobs import records
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

MIN_LENGTH = 5  # of a variant; shorter words have too many neighbours that are words of their own
TIMES_AS_FREQUENT = 100
# Each step from a variant to its better form multiplies the count, so a BIGINT leaves room for nine at most.
DOUBLINGS = 4


@F.pandas_udf(StringType())
def _form(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Compatibility characters replaced, accents composed, lower case."""
    for some in words:
        yield some.map(lambda word: unicodedata.normalize("NFKC", word).lower())


def _without_one(form: Column) -> Column:
    """Hashes of the form itself and of everything left when one character is taken out."""
    size = F.length(form)

    def taken_out(place: Column) -> Column:
        return F.xxhash64(F.concat(F.substring(form, F.lit(1), place - 1), F.substring(form, place + 1, size)))

    return F.array_distinct(F.transform(F.sequence(F.lit(1), size + 1), taken_out))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one inserted, deleted or replaced character, or two swapped neighbours, turn ``a`` into ``b``."""

    def swapped(place: Column) -> Column:
        pair = F.concat(F.substring(a, place + 1, F.lit(1)), F.substring(a, place, F.lit(1)))
        return F.concat(F.substring(a, F.lit(1), place - 1), pair, F.substring(a, place + 2, F.length(a))) == b

    edits = F.levenshtein(a, b)
    same_length = (edits == 2) & (F.length(a) == F.length(b)) & (F.length(a) > 1)
    return (edits == 1) | (same_length & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped))


def better_forms(forms: DataFrame) -> DataFrame:
    """(lang, form, better) for every variant in ``forms(lang, form, cnt)``: its most frequent neighbour.

    Forms one edit apart share what is left when each loses one character, or one of them none.  So they are joined
    on that instead of being compared with all others, and only what meets there is checked.
    """
    rare = forms.where(F.length("form") >= MIN_LENGTH).select("lang", "form", "cnt", F.explode(_without_one(F.col("form"))).alias("key"))
    frequent = forms.where(F.col("cnt") >= TIMES_AS_FREQUENT).select(
        "lang", F.col("form").alias("better"), F.col("cnt").alias("better_cnt"), F.explode(_without_one(F.col("form"))).alias("key")
    )
    # Divided, not multiplied: a large count times a hundred would not fit.
    enough = F.expr(f"better_cnt div {TIMES_AS_FREQUENT}") >= F.col("cnt")
    met = rare.join(frequent, ["lang", "key"]).where(enough).where(_one_edit(F.col("form"), F.col("better")))
    first = F.min(F.struct((-F.col("better_cnt")).alias("order"), "better"))
    return met.groupBy("lang", "form").agg(first.alias("best")).select("lang", "form", F.col("best.better").alias("better"))


def standard_spellings(words: DataFrame) -> DataFrame:
    """(lang, word, cnt, standard) for every word of ``words(lang, word, cnt)`` that has a more usual way of writing.

    Words are first taken together if they differ only in case or in how Unicode encodes them.  A variant of a
    variant gets the last form's spelling; the standard is the most frequent word of that form.
    """
    folder = work_dir(words.sparkSession, "spelling")
    written = save_and_reload(words.where("cnt > 0").withColumn("form", _form("word")), f"{folder}/written")
    usual = F.min(F.struct((-F.col("cnt")).alias("order"), "word"))
    forms = written.groupBy("lang", "form").agg(F.sum("cnt").alias("cnt"), usual.alias("usual"))
    forms = save_and_reload(forms.select("lang", "form", "cnt", F.col("usual.word").alias("usual")), f"{folder}/forms")
    steps = save_and_reload(better_forms(forms), f"{folder}/steps/0")
    for number in range(1, DOUBLINGS + 1):
        onwards = steps.select("lang", F.col("form").alias("better"), F.col("better").alias("last"))
        followed = steps.join(onwards, ["lang", "better"], "left").select("lang", "form", F.coalesce("last", "better").alias("better"))
        steps = save_and_reload(followed, f"{folder}/steps/{number}")
    standards = forms.join(steps, ["lang", "form"], "left").select("lang", "form", F.coalesce("better", "form").alias("last"))
    standards = standards.join(forms.select("lang", F.col("form").alias("last"), F.col("usual").alias("standard")), ["lang", "last"])
    named = written.join(standards.select("lang", "form", "standard"), ["lang", "form"])
    return named.where("word <> standard").select("lang", "word", "cnt", "standard")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the corpus, stop words included, that is a variant of a more usual spelling."""
    words = records(spark, tables_dir).where("w2 is null").groupBy("lang", F.col("w1").alias("word"))
    return standard_spellings(words.agg(F.sum("occurrences").alias("cnt")))
