"""Turning points in the use of words: histories divided into periods of steady use."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.plans.corpus_jobs import records
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

TIED = 1e-6
# Numbers in one matrix of words by years, which stays in a processor's cache.
MATRIX_SIZE = 1 << 15
PERIODS = "lang string, word string, period int, first_year int, last_year int, cnt bigint, share double"


def period_starts(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Where the cheapest periods of each word start: booleans of the shape of ``counts(word, year)``.

    A period costs its negative log-likelihood under one steady share, twice, divided by how much more the word
    varies than chance explains; each period after the first adds ``2 ln(years)``.  Of equally cheap divisions
    the one with the fewest periods is taken, then the one with the earliest boundaries.
    """
    words, years = counts.shape
    sums = np.concatenate([np.zeros((words, 1)), counts.cumsum(axis=1)], axis=1)
    sizes = np.concatenate([[0.0], totals.cumsum(dtype=float)])
    share = sums[:, -1:] / sizes[-1]
    expected = share * totals
    spread = ((counts - expected) ** 2 / expected).sum(axis=1) / max(years - 1, 1)
    spread = np.maximum(spread, 1.0) if years > 1 else np.ones(words)
    # Best division of the years from each one on: its cost, its number of periods and where its second period starts.
    cost, periods = np.zeros((words, years + 1)), np.zeros((words, years + 1), int)
    following = np.zeros((words, years), int)
    penalty = np.full(years + 1, 2 * np.log(years))
    penalty[-1] = 0
    for start in range(years - 1, -1, -1):
        inside = sums[:, start + 1 :] - sums[:, start : start + 1]
        # Measured against the overall share, which changes every division alike and keeps the numbers small.
        expected = share * (sizes[start + 1 :] - sizes[start])
        whole = inside * np.log(np.maximum(inside, 0.5) / expected)
        whole *= -2 / spread[:, None]
        whole += cost[:, start + 1 :] + penalty[start + 1 :]
        cost[:, start] = whole.min(axis=1)
        order = periods[:, start + 1 :] * (years + 1) + np.arange(start + 1, years + 1)
        chosen = np.where(whole < cost[:, start : start + 1] + TIED, order, np.iinfo(int).max).argmin(axis=1) + start + 1
        following[:, start] = chosen
        periods[:, start] = periods[np.arange(words), chosen] + 1
    starts = np.zeros((words, years + 1), bool)
    at = np.zeros(words, int)
    while (at < years).any():
        starts[np.arange(words), at] = True
        at = np.where(at < years, following[np.arange(words), np.minimum(at, years - 1)], years)
    return starts[:, :years]


def _divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in PERIODS.split(", ")]
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), object)
        for lang in dict.fromkeys(languages):
            own = batch.filter(pa.array(languages == lang))
            calendar = own.column("calendar")[0].as_py()
            years = np.array([entry["year"] for entry in calendar])
            totals = np.array([entry["total"] for entry in calendar])
            size = max(1, MATRIX_SIZE // len(years))
            for first in range(0, own.num_rows, size):
                rows = own.slice(first, size)
                counts = rows.column("counts").flatten().to_numpy().reshape(-1, len(years))
                word, start = np.nonzero(period_starts(counts, totals))
                last = np.append(word[1:] != word[:-1], True)
                stop = np.where(last, len(years), np.append(start[1:], 0))
                period = np.arange(len(word)) - np.searchsorted(word, word) + 1
                sums = np.pad(counts.cumsum(axis=1), ((0, 0), (1, 0)))
                sizes = np.pad(totals.cumsum(), (1, 0))
                cnt = sums[word, stop] - sums[word, start]
                columns = [
                    pa.array([lang] * len(word), pa.string()),
                    rows.column("word").take(pa.array(word)),
                    pa.array(period, pa.int32()),
                    pa.array(years[start], pa.int32()),
                    pa.array(years[stop - 1], pa.int32()),
                    pa.array(cnt, pa.int64()),
                    pa.array(cnt / (sizes[stop] - sizes[start])),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)


def periods_of_use(yearly: DataFrame) -> DataFrame:
    """Periods of steady use of every word of ``yearly(lang, word, year, cnt)``, which is read twice.

    One row (lang, word, period, first_year, last_year, cnt, share) per period.  A word's history has one number for
    each year that its language's corpus covers, so it fits a row however frequent the word is.
    """
    seen = yearly.where("cnt > 0")
    totals = seen.groupBy("lang", "year").agg(F.sum("cnt").alias("total"))
    calendars = totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("year", "total"))).alias("calendar"))
    # Saved, so that Spark knows its size when it plans the join.
    calendars = save_and_reload(calendars, f"{work_dir(yearly.sparkSession, 'periods')}/calendars")
    words = seen.groupBy("lang", "word").agg(F.map_from_entries(F.collect_list(F.struct("year", "cnt"))).alias("history"))
    counts = F.transform("calendar", lambda entry: F.coalesce(F.col("history")[entry["year"]], F.lit(0).cast("bigint")))
    # Few bytes of history are much work to divide: spread the words over all cores.
    words = words.repartition(int(yearly.sparkSession.conf.get("spark.sql.shuffle.partitions")), "lang", "word")
    return words.join(calendars, "lang").select("lang", "word", "calendar", counts.alias("counts")).mapInArrow(_divide, PERIODS)


def turning_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years in which each word's use changed, as periods of steady use; stop words included."""
    words = records(spark, tables_dir).where("w2 is null").groupBy("lang", F.col("w1").alias("word"), "year")
    yearly = words.agg(F.sum("occurrences").alias("cnt"))
    return periods_of_use(save_and_reload(yearly, f"{work_dir(spark, 'turning_points')}/yearly"))
