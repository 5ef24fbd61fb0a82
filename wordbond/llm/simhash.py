"""Near-duplicate groups of texts by SimHash.

A text's fingerprint holds, for each of 64 bits, what most hashes of its word shingles have there.
Texts whose fingerprints differ in at most two bits are linked; groups are whatever links connect.

Finding the links compares no two texts directly:

1. *Embedding.* A fingerprint is cut into 24 segments of 2 or 3 bits, and the numbers of bits set in the segments
   are its coordinates.  One differing bit moves one coordinate by one, so the Manhattan distance of two
   points is never more than the number of differing bits.
2. *Grid join.* Two points at distance two or less have a grid cell in common that is at most one
   step away from either.  Every point therefore visits its own and the neighbouring cells, and the visitors
   of a cell are its candidates.
3. *Exact check.* Two fingerprints differ in at most two bits exactly if some 64-bit value is at most
   one bit away from both, and that value lies in a cell that both visit.  So each visitor names the values of
   the cell that it can reach with one bit, and those that name the same value are linked.  At most 65
   fingerprints can name a value, so groups stay small however many near copies fill a cell, and
   links to the smallest of each group connect them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.components import connected_components
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

SEGMENT_BITS = [3] * 16 + [2] * 8
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text: lower-cased (A-Z) words, shingles joined by spaces, XXH64 of each."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    size = min(shingle_words, len(words))
    starts = [0, *(spaces[: len(words) - size] + 1).tolist()]
    ends = [*spaces[size - 1 :].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, fingerprint) for every row; a null text has no words and fingerprint 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _grid_cells(value: Column) -> Column:
    """The point's own cell and the cells one step away along one coordinate, packed into longs."""
    # Coordinates run from 0 to 3; shifted by one, they and their neighbours fit a digit of base 6.
    weights = [6**i for i in range(len(SEGMENT_BITS))]
    offsets = [sum(SEGMENT_BITS[:i]) for i in range(len(SEGMENT_BITS))]
    digits = (
        F.bit_count(F.shiftrightunsigned(value, offset).bitwiseAND(F.lit(2**size - 1))) + 1
        for offset, size in zip(offsets, SEGMENT_BITS)
    )
    point = reduce(add, (digit.cast("long") * F.lit(weight) for digit, weight in zip(digits, weights)))
    steps = [0, *weights, *(-weight for weight in weights)]
    return F.transform(F.array(*(F.lit(step).cast("long") for step in steps)), lambda step: point + step)


def _reached_in_cell(value: Column, step: Column) -> Column:
    """The values at most one bit away from ``value`` in the cell that is at place ``step`` of `_grid_cells`."""
    flips = [1 << bit if bit < 63 else -(1 << 63) for bit in range(64)]
    offsets = [sum(SEGMENT_BITS[:i]) for i in range(len(SEGMENT_BITS))]
    segments = [flips[offset : offset + size] for offset, size in zip(offsets, SEGMENT_BITS)]
    by_step = F.array(*(F.array(*(F.lit(flip).cast("long") for flip in some)) for some in [[0], *segments, *segments]))
    # A step up sets a bit of its segment, a step down clears one.
    sets = step <= len(SEGMENT_BITS)
    leading = F.filter(F.get(by_step, step), lambda flip: (value.bitwiseAND(flip) == 0) == sets)
    return F.transform(leading, lambda flip: value.bitwiseXOR(flip))


def linked_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values at most two bits apart, each value given once."""
    # A fingerprint visits 49 cells: spread the few bytes they start from over all cores first.
    spread = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    visits = spread.select("fingerprint", F.posexplode(_grid_cells(F.col("fingerprint"))).alias("step", "cell"))
    shared = visits.groupBy("cell").count().where("count > 1")
    candidates = visits.join(shared, "cell", "left_semi")
    reached = candidates.select("fingerprint", F.explode(_reached_in_cell(F.col("fingerprint"), F.col("step"))).alias("between"))
    groups = reached.groupBy("between").agg(F.array_sort(F.collect_set("fingerprint")).alias("members")).where("size(members) > 1")
    return groups.select(F.col("members")[0].alias("a"), F.explode("members").alias("b")).where("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id of the group, the row's own included.  Equal texts always share a group, as do
    all texts without words (null, empty, blank).  Rows with a null id get the group's smallest known
    id, null if there is none.  Repeated rows are kept.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "simhash")
    rows = save_and_reload(fingerprints(docs, shingle_words, id_col, text_col), f"{folder}/fingerprints")
    smallest = save_and_reload(rows.groupBy("fingerprint").agg(F.min("id").alias("smallest")), f"{folder}/distinct")
    roots = connected_components(linked_fingerprints(smallest.select("fingerprint")))
    grouped = smallest.join(roots, smallest["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    first = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = grouped.join(first, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint in hexadecimal, component_id."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
