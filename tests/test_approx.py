"""Approximate profiles against their exact counterparts."""

from __future__ import annotations

from wordbond.operators.scoring import drop_undefined_scores
from wordbond.plans import corpus_jobs as cj
from wordbond.plans import score_jobs as sj


def test_vocabulary_estimates_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    exact = {(r.lang, r.decade): (r.words, r.pairs) for r in cj.decade_vocabulary(spark, tables).collect()}
    approx = {(r.lang, r.decade): (r.words_est, r.pairs_est) for r in cj.approx_vocabulary_size(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, (words, pairs) in exact.items():
        words_est, pairs_est = approx[key]
        assert abs(words_est - words) <= 0.05 * words
        assert abs(pairs_est - pairs) <= 0.05 * pairs


def test_g2_quantiles_fall_within_rank_tolerance(spark, data_root):
    tables = f"{data_root}/sf0.01"
    scored = drop_undefined_scores(sj.llr_stable(spark, tables)).select("lang", "decade", "g2").collect()
    by_group: dict = {}
    for r in scored:
        by_group.setdefault((r.lang, r.decade), []).append(r.g2)
    rows = sj.approx_g2_quantiles(spark, tables).collect()
    assert {(r.lang, r.decade) for r in rows} == set(by_group)
    for r in rows:
        values = sorted(by_group[(r.lang, r.decade)])
        m = len(values)
        ranks = [i for i, v in enumerate(values, start=1) if v == r.g2]
        assert ranks, (r.lang, r.decade, r.q)
        assert any(abs(rank - r.q * m) <= max(1.0, 0.01 * m) for rank in ranks), (r.lang, r.decade, r.q)
