"""Usage per year: neighbouring years and gaps, and rows that are spread only where they are summed."""

from __future__ import annotations

import pytest

from wordbond.plans.usage_jobs import smoothed_shares

LAST_YEAR = 2147483647


def _yearly(spark, rows):
    return spark.createDataFrame(rows, "lang string, w1 string, w2 string, year int, cnt long")


def test_shares_are_smoothed_over_the_years_of_the_corpus(spark):
    years = [1990, 1991, 1995, 1998, LAST_YEAR]
    rows = [("eng", "tea", None, year, 8) for year in years] + [("eng", "ale", None, year, 2) for year in (1990, 1995, LAST_YEAR)]
    got = {(r.w1, r.year): r[4:] for r in smoothed_shares(_yearly(spark, rows)).collect() if r.w1 == "ale"}
    assert got == {
        ("ale", 1990): (2, pytest.approx(0.2), pytest.approx(0.1)),
        ("ale", 1991): (0, 0.0, pytest.approx(0.1)),
        ("ale", 1995): (2, pytest.approx(0.2), pytest.approx(0.1)),
        ("ale", 1998): (0, 0.0, pytest.approx(0.1)),
        ("ale", LAST_YEAR): (2, pytest.approx(0.2), pytest.approx(0.2)),
    }


def test_rows_are_not_multiplied_before_they_are_shuffled(spark):
    plan = smoothed_shares(_yearly(spark, [("eng", "tea", None, 1990, 8)]))._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
