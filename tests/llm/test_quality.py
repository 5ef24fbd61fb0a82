"""Quality counts against plain counting, and the line field on held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from wordbond.llm.quality import FEATURES, LineField, fit_line_field, judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_odd_texts(spark):
    rng = random.Random(4)
    bits = ["a", "b", "été", "A", "日本", "**", "|", "\n", "\n\n", "\t", "\r\n", "\xa0"]
    texts = [None, "", "\n", "word", "same line\nsame line\nSame line"]
    texts += [" ".join(rng.choice(bits) for _ in range(rng.randrange(300))) for _ in range(120)]
    texts += ["one two three four five six seven eight nine\n" * 400]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    field = LineField(np.array([1.0] + [0.0] * (len(FEATURES) - 1)))
    got = {r.doc_id: r for r in judge_quality(docs, field).collect()}
    for i, text in enumerate(texts):
        row, expected = got[i], plain_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected, text
        assert row.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert row.kept == (not row.base_failed)
    assert judge_quality(docs.limit(0), field).count() == 0


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for _ in range(50):
        features = rng.normal(size=(rng.integers(1, 9), len(FEATURES)))
        field = LineField(rng.normal(size=len(FEATURES)), float(rng.normal()))
        scores = features @ field.emission

        def weight(labels):
            return (scores * labels).sum() + field.stay * (labels[1:] == labels[:-1]).sum()

        every = [np.array([n >> i & 1 for i in range(len(scores))]) for n in range(2 ** len(scores))]
        assert np.isclose(weight(field.decode(features).astype(int)), max(map(weight, every)))


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    field = fit_line_field(docs, labels.where("doc_id % 2 = 0"))
    found = judge_quality(docs, field).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed")
    shares = {r.quality: r.kept for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.1


def test_documents_may_have_a_column_named_like_a_label(spark):
    docs = spark.createDataFrame([(1, "A good line.\n" * 5000, "x"), (2, "menu | login", "y")], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert judge_quality(docs, fit_line_field(docs, labels)).count() == 2
