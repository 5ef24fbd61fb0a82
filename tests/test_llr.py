"""Log-likelihood scores against high-precision decimal arithmetic and known edge cases."""

from __future__ import annotations

import math
from decimal import Decimal, getcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wordbond.operators.scoring import score_pairs

getcontext().prec = 60


def decimal_log_lambda(c1: int, c2: int, c12: int, n: int) -> float:
    """-sum O ln(O/E) over the 2x2 table, in 60-digit decimals (0 ln 0 = 0)."""
    table = [
        (c12, Decimal(c1) * c2 / n),
        (c1 - c12, Decimal(c1) * (n - c2) / n),
        (c2 - c12, Decimal(n - c1) * c2 / n),
        (n - c1 - c2 + c12, Decimal(n - c1) * (n - c2) / n),
    ]
    total = sum((Decimal(o) * (Decimal(o) / e).ln() for o, e in table if o > 0), Decimal(0))
    return float(-total)


def scores(spark, rows, arithmetic):
    df = spark.createDataFrame(rows, "c1 bigint, c2 bigint, c12 bigint, n bigint")
    out = score_pairs(df, arithmetic, with_kind=True).orderBy("c1", "c2", "c12", "n").collect()
    return {(r.c1, r.c2, r.c12, r.n): (r.log_lambda, r.g2, r.kind) for r in out}


def test_worked_example_scores(spark):
    got = scores(spark, [(30, 20, 15, 100), (10, 40, 8, 100), (10, 20, 1, 100), (30, 40, 12, 100),
                         (5, 5, 5, 20), (5, 10, 1, 20)], "stable")
    expected = {
        (30, 20, 15, 100): -11.233522,
        (10, 40, 8, 100): -3.723516,
        (10, 20, 1, 100): -0.401154,
        (30, 40, 12, 100): 0.0,
        (5, 5, 5, 20): -11.246703,
        (5, 10, 1, 20): -1.265756,
    }
    for key, value in expected.items():
        assert got[key][0] == pytest.approx(value, abs=1e-6)
        assert got[key][1] == pytest.approx(-2 * value, abs=2e-6)


def test_edge_cases_stable_and_direct(spark):
    rows = [(30, 20, 5, 1_000_000_000), (100, 100, 100, 1_000_000), (200, 200, 20, 1_000_000),
            (2_000_000, 3_000_000, 500_000, 5_000_000_000), (5, 20, 7, 100), (10, 10, 9, 10)]
    stable = scores(spark, rows, "stable")
    direct = scores(spark, rows, "direct")
    assert stable[(30, 20, 5, 1_000_000_000)][0] == pytest.approx(-75.805601, abs=1e-6)
    assert direct[(30, 20, 5, 1_000_000_000)][0] == pytest.approx(-75.805601, abs=1e-5)
    assert stable[(100, 100, 100, 1_000_000)][0] == pytest.approx(-1021.029037, abs=1e-6)
    assert direct[(100, 100, 100, 1_000_000)][2] == "-inf"
    assert stable[(200, 200, 20, 1_000_000)][0] == pytest.approx(-106.394583, abs=1e-6)
    assert direct[(200, 200, 20, 1_000_000)][2] == "nan"
    assert stable[(2_000_000, 3_000_000, 500_000, 5_000_000_000)][0] == pytest.approx(-2629541.644527, rel=1e-12)
    assert direct[(2_000_000, 3_000_000, 500_000, 5_000_000_000)][2] == "nan"
    for key in [(5, 20, 7, 100), (10, 10, 9, 10)]:
        assert stable[key][0] is None and stable[key][2] == "undefined"
        assert direct[key][0] is None and direct[key][2] == "undefined"


counts = st.integers(min_value=1, max_value=10**9)


@st.composite
def consistent_tables(draw):
    n = draw(st.integers(min_value=2, max_value=10**12))
    c1 = draw(st.integers(min_value=1, max_value=n - 1))
    c2 = draw(st.integers(min_value=0, max_value=n))
    low = max(0, c1 + c2 - n)
    high = min(c1, c2)
    c12 = draw(st.integers(min_value=low, max_value=high))
    return c1, c2, c12, n


@settings(max_examples=20, deadline=None)
@given(st.lists(consistent_tables(), min_size=1, max_size=60))
def test_stable_matches_decimal_and_laws(spark, tables):
    got = scores(spark, tables, "stable")
    for c1, c2, c12, n in tables:
        log_lambda, g2, kind = got[(c1, c2, c12, n)]
        exact = decimal_log_lambda(c1, c2, c12, n)
        assert kind == "finite"
        assert log_lambda == pytest.approx(exact, rel=1e-9, abs=1e-6)
        assert g2 >= -1e-6
        assert not math.isnan(g2)


def test_g2_symmetric_in_word_counts(spark):
    rows = [(30, 20, 15, 100), (20, 30, 15, 100), (700, 9000, 55, 10**7), (9000, 700, 55, 10**7)]
    got = scores(spark, rows, "stable")
    assert got[(30, 20, 15, 100)][1] == pytest.approx(got[(20, 30, 15, 100)][1], rel=1e-12)
    assert got[(700, 9000, 55, 10**7)][1] == pytest.approx(got[(9000, 700, 55, 10**7)][1], rel=1e-12)
