"""Dictionaries, decade keywords, the next-word model and vocabulary drift."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest

from wordbond.functions import vectors
from wordbond.operators.counts import unigram_counts
from wordbond.plans import vocabulary_sql as sql
from wordbond.session import checkpoint_root


def test_blocks_are_compared_whole_in_small_runs(monkeypatch):
    monkeypatch.setattr(vectors, "CELLS", 7)
    traits = [[1, 2, 3], [2, 3], [1, 2, 3, 4], [5], [3, 2]]
    table = pa.table({
        "left": [0] * 5, "right": [1] * 5, "block": [0, 0, 1, 1, 1], "number": [10, 11, 12, 13, 14],
        "traits": traits, "weights": [[len(t) ** -0.5] * len(t) for t in traits],
    })
    found = vectors.block_comparison(2, 0.1)(table).to_pylist()
    assert {(r["a"], r["b"], r["shared"]) for r in found} == {(10, 12, 3), (10, 14, 2), (11, 12, 2), (11, 14, 2)}
