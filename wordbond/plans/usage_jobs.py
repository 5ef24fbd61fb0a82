"""Jobs over the yearly history of words and pairs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordbond.plans.corpus_jobs import records
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

NGRAM = ["lang", "w1", "w2"]


def smoothed_shares(yearly: DataFrame, reach: int = 3) -> DataFrame:
    """Shares per year, and their mean over the years within ``reach``: (lang, w1, w2, year, cnt, share, smoothed).

    ``yearly`` has one row per (lang, w1, w2, year) with ``cnt``; ``w2`` is null for single words.  Shares are of all
    single words of the year.  Years without any are left out of everything, and years without the n-gram count as 0.
    An n-gram's history is read once in order of years, at most one row a year.
    """
    yearly = yearly.withColumn("year", F.col("year").cast("long"))  # the last years have later neighbours too
    totals = yearly.where("w2 is null").groupBy("lang", "year").agg(F.sum("cnt").alias("total")).where("total > 0")
    near = totals.select("lang", "year", F.explode(F.sequence(F.col("year") - reach, F.col("year") + reach)).alias("near"))
    # One row per language, year and neighbouring year that the corpus covers.
    near = near.join(totals.select("lang", F.col("year").alias("near")), ["lang", "near"])
    years = near.groupBy("lang", F.col("year").alias("near")).agg(F.count("*").alias("years"))
    around = near.join(years, ["lang", "near"]).groupBy("lang", "year").agg(
        F.collect_list(F.struct(F.col("near").alias("year"), "years")).alias("near")
    )
    # The tables of years have one row per language and year: small.
    shares = yearly.where("cnt > 0").join(F.broadcast(totals), ["lang", "year"])
    shares = shares.select(*NGRAM, "year", "cnt", (F.col("cnt") / F.col("total")).alias("share"))
    history = Window.partitionBy(*NGRAM).orderBy("year")
    ahead = shares.select(
        *NGRAM,
        "year",
        F.lag("year").over(history).alias("previous"),
        F.collect_list(F.struct("year", "cnt", "share")).over(history.rangeBetween(0, 2 * reach)).alias("rows"),
    )

    def smoothed(at: Column) -> Column:
        def total(name: str, zero: Column, chosen: Callable[[Column], Column]) -> Column:
            return F.aggregate(F.filter("rows", chosen), zero, lambda done, row: done + row[name])

        return F.struct(
            at["year"].cast("int").alias("year"),
            total("cnt", F.lit(0).cast("long"), lambda row: row["year"] == at["year"]).alias("cnt"),
            total("share", F.lit(0.0), lambda row: row["year"] == at["year"]).alias("share"),
            (total("share", F.lit(0.0), lambda row: row["year"] <= at["year"] + reach) / at["years"]).alias("smoothed"),
        )

    # Each year is written by the first row that it is near to, which has all others near to it ahead.
    first_near = F.filter("near", lambda at: F.col("previous").isNull() | (at["year"] > F.col("previous") + reach))
    return ahead.join(F.broadcast(around), ["lang", "year"]).select(*NGRAM, F.inline(F.transform(first_near, smoothed)))


def usage_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table behind a usage chart: every word's and pair's share of its language per year, stop words included."""
    yearly = records(spark, tables_dir).groupBy(*NGRAM, "year").agg(F.sum("occurrences").alias("cnt"))
    return smoothed_shares(save_and_reload(yearly, f"{work_dir(spark, 'usage_timeline')}/yearly"))
