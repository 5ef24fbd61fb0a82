"""Dunning's log-likelihood ratio for a word pair, as Spark column expressions.

With ``c1`` the count of the first word, ``c2`` that of the second, ``c12`` that of the pair and
``n`` the corpus size of the decade::

    p = c2 / n        p1 = c12 / c1        p2 = (c2 - c12) / (n - c1)
    lnL(k, m, x) = k ln x + (m - k) ln(1 - x)
    log_lambda = lnL(c12, c1, p) + lnL(c2 - c12, n - c1, p)
               - lnL(c12, c1, p1) - lnL(c2 - c12, n - c1, p2)
    g2 = -2 log_lambda

(Dunning 1993; Manning and Schuetze 1999, section 5.3.4).  ``log_lambda`` is at most 0 and 0 means
independence.

Two arithmetics are offered:

* ``stable`` regroups the four terms over the 2x2 contingency table into non-negative parts
  ``E h(O/E - 1)`` built from an exactly computed determinant, so nothing underflows, overflows or
  cancels, and perfect pairs keep a finite score.  A term whose coefficient is 0 counts as 0.
* ``direct`` forms every likelihood ``x^k (1-x)^(m-k)`` in IEEE doubles before its logarithm, which
  underflows to 0 for frequent words (ln 0 = -Infinity; -Infinity minus -Infinity is NaN).  It
  reproduces the legacy scores.

Both return NULL unless the counts can come from one corpus:
``0 <= c12 <= least(c1, c2)``, ``0 < c1 < n`` and ``c1 + c2 - c12 <= n``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEG_INF = float("-inf")


def consistent_counts(c1: Column, c2: Column, c12: Column, n: Column) -> Column:
    """True when the four counts can describe one corpus (the score is defined)."""
    return F.coalesce(
        (c12 >= 0) & (c12 <= F.least(c1, c2)) & (c1 > 0) & (c1 < n) & (c2 - c12 <= n - c1),
        F.lit(False),
    )


def _d(c: Column) -> Column:
    return c.cast("double")


# Below this |x| the excess h(x) = (1+x) ln(1+x) - x is summed as its power series, which avoids
# the cancellation of the closed form.
_SERIES_LIMIT = 1e-3


def _excess(x: Column) -> Column:
    """h(x) = (1+x) ln(1+x) - x >= 0, accurate for small and large x."""
    series = x * x * (
        F.lit(1 / 2) - x * (F.lit(1 / 6) - x * (F.lit(1 / 12) - x * (F.lit(1 / 20) - x * (F.lit(1 / 30) - x / 42))))
    )
    closed = (F.lit(1.0) + x) * F.log1p(x) - x
    return F.when(F.abs(x) < _SERIES_LIMIT, series).otherwise(closed)


def log_lambda_stable(c1: Column, c2: Column, c12: Column, n: Column) -> Column:
    """Stable ``log_lambda``; NULL when undefined.

    With observed counts ``O`` and expected counts ``E = row * column / n`` of the 2x2 table,
    ``-log_lambda = sum O ln(O/E) = sum [O ln(O/E) - O + E] = sum E h(x)``, where
    ``x = O/E - 1 = +-D / (row * column)`` and ``D = c12 n - c1 c2`` is formed exactly in
    decimals.  Every term is non-negative, so the sum never cancels; ``h`` is the excess above.
    """
    dec = "decimal(38,0)"
    det = (c12.cast(dec) * n.cast(dec) - c1.cast(dec) * c2.cast(dec)).cast("double")
    a, b, ab, tot = _d(c1), _d(c2), _d(c12), _d(n)
    cells = (
        (ab, a, b, 1.0),                          # both words
        (a - ab, a, tot - b, -1.0),               # first word only
        (b - ab, tot - a, b, -1.0),               # second word only
        (tot - a - b + ab, tot - a, tot - b, 1.0),  # neither word
    )
    total = None
    for observed, row, column, sign in cells:
        margin = row * column
        expected = F.try_divide(margin, tot)
        x = F.lit(sign) * F.try_divide(det, margin)
        term = F.when(observed == 0, expected).otherwise(expected * _excess(x))
        total = term if total is None else total + term
    return F.when(consistent_counts(c1, c2, c12, n), -total + F.lit(0.0))


def _ln_or_neg_inf(x: Column) -> Column:
    # Spark's ln(0) is NULL; the IEEE value is -Infinity.
    return F.when(x == 0.0, F.lit(NEG_INF)).otherwise(F.ln(x))


def _likelihood(k: Column, m: Column, x: Column) -> Column:
    return F.pow(x, k) * F.pow(F.lit(1.0) - x, m - k)


def log_lambda_direct(c1: Column, c2: Column, c12: Column, n: Column) -> Column:
    """``log_lambda`` with each likelihood formed before its logarithm; NULL when undefined.

    Returns the IEEE value otherwise, NaN and -Infinity included.
    """
    a, b, ab, tot = _d(c1), _d(c2), _d(c12), _d(n)
    p = F.try_divide(b, tot)
    p1 = F.try_divide(ab, a)
    p2 = F.try_divide(b - ab, tot - a)
    value = (
        _ln_or_neg_inf(_likelihood(ab, a, p))
        + _ln_or_neg_inf(_likelihood(b - ab, tot - a, p))
        - _ln_or_neg_inf(_likelihood(ab, a, p1))
        - _ln_or_neg_inf(_likelihood(b - ab, tot - a, p2))
    )
    return F.when(consistent_counts(c1, c2, c12, n), value + F.lit(0.0))


def score_kind(log_lambda: Column) -> Column:
    """Label a score: 'undefined' (NULL), 'nan', '-inf', '+inf' or 'finite'."""
    return (
        F.when(log_lambda.isNull(), F.lit("undefined"))
        .when(F.isnan(log_lambda), F.lit("nan"))
        .when(log_lambda == F.lit(NEG_INF), F.lit("-inf"))
        .when(log_lambda == F.lit(float("inf")), F.lit("+inf"))
        .otherwise(F.lit("finite"))
    )


def g2_of(log_lambda: Column) -> Column:
    """The published statistic ``G^2 = -2 log_lambda`` (strongest association is largest)."""
    return F.lit(-2.0) * log_lambda + F.lit(0.0)
