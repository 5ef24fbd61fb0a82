"""Unigram scores against plain counting; the filter's scores are probabilities and predict better."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from wordbond.llm import perplexity
from wordbond.llm.perplexity import FrequencyFilter, score_texts
from wordbond.llm.words import mix


def plain_tokens(text: str | None) -> list[str]:
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")), "\n"]


def test_filter_returns_what_was_entered():
    keys = mix(np.arange(1, 20_001, dtype=np.uint64))
    steps = np.arange(len(keys)) % 15 + 1
    table = FrequencyFilter(keys, steps)
    assert (table.step(keys) >= steps).all() and (table.step(keys) == steps).mean() > 0.95
    assert (table.step(mix(keys + np.uint64(1 << 40))) > 0).mean() < 0.03


def test_scores(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text").limit(300)
    rows = [tuple(r) for r in docs.collect()] + [(-1, None), (-2, ""), (-2, ""), (-3, "Never seen before")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, score int")
    training = docs.where("doc_id % 4 > 0")
    counts = Counter(t for i, text in rows if math.fmod(i, 4) > 0 for t in plain_tokens(text))
    total, mass = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    got = sorted(score_texts(docs, training).collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    held_out = [0.0, 0.0]
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: r[0])):
        tokens = plain_tokens(text)
        assert (row.doc_id, row.n_tokens, row.train_tokens) == (doc_id, len(tokens), total)
        assert row.n_known == sum(counts[t] > 0 for t in tokens)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 0.5) / mass) for t in tokens), rel_tol=1e-9)
        assert row.score <= 0
        if doc_id % 4 == 0:
            held_out[0] += row.base_score
            held_out[1] += row.score
    assert held_out[1] > held_out[0]
    assert score_texts(docs.limit(0), training).count() == 0
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in score_texts(docs, training.limit(0)).collect())


def test_rare_words_and_pairs_are_learned(spark, monkeypatch):
    lessons = ["w " * 400_000] * 8 + ["seldom", "seldom", "red fox", "blue sky"]
    training = spark.createDataFrame([(t,) for t in lessons], "text string")
    docs = spark.createDataFrame(list(enumerate(["seldom", "unseen", "red fox", "red sky"])), "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, training).collect()}
    assert score[0] > score[1] + 0.3 and score[2] > score[3] + 0.3
    monkeypatch.setattr(perplexity, "GROUP_BYTES", 1)  # every filter is sent by itself
    assert {r.doc_id: r.score for r in score_texts(docs, training).collect()} == score
