"""Comparing sparse vectors block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sums and products held at once.
CELLS = 2_000_000


def _entries(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the vectors and, for every entry, its vector's place, its trait and its weight."""
    lists = vectors["traits"].combine_chunks()
    owners = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    weights = vectors["weights"].combine_chunks().flatten()
    return vectors["number"].to_numpy(), owners, lists.flatten().to_numpy(), weights.to_numpy()


def block_comparison(least_shared: int, least_similarity: float) -> Callable[[pa.Table], pa.Table]:
    """A function that compares the vectors of two blocks, ``left`` and ``right``, or of one block with each other.

    Its input has ``left, right, block, number, traits, weights``: the traits of every vector and their weights, scaled to
    length 1.  It returns pairs (a, b, shared, similarity) that share enough traits and whose product is high enough.
    """

    def compare(group: pa.Table) -> pa.Table:
        left, right = group["left"][0], group["right"][0]
        numbers, owners, traits, weights = _entries(group.filter(pc.equal(group["block"], left)))
        others, having, theirs, their_weights = _entries(group.filter(pc.equal(group["block"], right)))
        by_trait = np.argsort(theirs, kind="stable")
        having, theirs, their_weights = having[by_trait], theirs[by_trait], their_weights[by_trait]
        begin = np.searchsorted(theirs, traits, "left")
        meetings = np.searchsorted(theirs, traits, "right") - begin

        # Vectors are taken in runs that need about as many cells and products as may be held.
        load = np.bincount(owners, meetings, len(numbers)) + len(others)
        runs = np.flatnonzero(np.diff(np.cumsum(load) // CELLS, prepend=-1))
        found = [(numbers[:0], others[:0], np.zeros(0, np.int64), np.zeros(0))]
        for first, end in zip(runs, [*runs[1:], len(numbers)]):
            own = slice(*np.searchsorted(owners, [first, end]))
            times = meetings[own]
            met = np.arange(times.sum()) + np.repeat(begin[own] - np.cumsum(times) + times, times)
            cells = np.repeat((owners[own] - first) * len(others), times) + having[met]
            products = np.bincount(cells, np.repeat(weights[own], times) * their_weights[met])
            shared = np.bincount(cells)
            near = np.flatnonzero((products >= least_similarity) & (shared >= least_shared))
            a, b = numbers[first + near // len(others)], others[near % len(others)]
            # Within one block every pair is met twice, and every vector meets itself.
            once = (a < b) | (left != right)
            found.append((a[once], b[once], shared[near][once], np.minimum(products[near][once], 1.0)))
        return pa.table(dict(zip(("a", "b", "shared", "similarity"), map(np.concatenate, zip(*found)))))

    return compare
