"""Periods of steady use against trying every division."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np

from wordbond.plans.period_jobs import period_starts, periods_of_use


def cheapest_division(counts, totals):
    """Starts of the best periods, found by trying all divisions."""
    m, k_all, n_all = len(counts), sum(counts), sum(totals)
    expected = [k_all * t / n_all for t in totals]
    spread = max(1, sum((c - e) ** 2 / e for c, e in zip(counts, expected)) / (m - 1)) if m > 1 else 1
    found = []
    for size in range(m):
        for cuts in itertools.combinations(range(1, m), size):
            cost = 2 * math.log(m) * size
            for a, b in itertools.pairwise((0, *cuts, m)):
                k, n = sum(counts[a:b]), sum(totals[a:b])
                cost -= 2 * k * math.log(k / n) / spread if k else 0
            found.append((cost, size, cuts))
    best = min(found)[0]
    return (0, *min((size, cuts) for cost, size, cuts in found if cost < best + 1e-6)[1])


def test_starts_are_those_of_the_cheapest_division():
    rng = random.Random(4)
    for years in (1, 2, 5, 9):
        totals = [rng.randint(500, 2000) for _ in range(years)]
        words = []
        for _ in range(40):
            rates = [rng.choice([0, 0, 0.01, 0.1])] * years
            for _ in range(2):
                at = rng.randrange(years)
                rates[at:] = [rng.choice([0, 0.02, 0.2])] * (years - at)
            words.append([round(r * t * rng.uniform(0.8, 1.2)) for r, t in zip(rates, totals)])
            words[-1][rng.randrange(years)] += 1
        starts = period_starts(np.array(words), np.array(totals))
        for counts, row in zip(words, starts):
            assert tuple(np.flatnonzero(row)) == cheapest_division(counts, totals), counts


def test_periods_cover_the_years_of_their_language(spark):
    rows = [("eng", "tea", year, 1000) for year in range(1950, 1962)]
    rows += [("eng", "radio", year, 400) for year in range(1956, 1962)]
    rows += [("heb", "tea", 1999, 5), ("heb", "cup", 1999, 0)]
    yearly = spark.createDataFrame(rows, "lang string, word string, year int, cnt bigint")
    got = {(r.lang, r.word, r.period): (r.first_year, r.last_year, r.cnt) for r in periods_of_use(yearly).collect()}
    assert got["eng", "radio", 1] == (1950, 1955, 0)
    assert got["eng", "radio", 2] == (1956, 1961, 2400)
    assert got["heb", "tea", 1] == (1999, 1999, 5)
    assert ("heb", "cup", 1) not in got
    assert periods_of_use(yearly.limit(0)).count() == 0
