"""Groups of texts whose sets of word shingles mostly agree (Jaccard similarity), without comparing all pairs.

1. *Parity sketches.* Every distinct shingle of a text flips one place of a bit sketch.  What two texts share cancels
   out, so their sketches differ in at most as many places as their sets differ in shingles.  The sketch is kept
   twice: folded to 1,024 bits for counting differing bits, and cut into parts, each kept as the XOR of its shingles'
   hashes.
2. *Pigeonhole join per size band.* Sets of similar size meet in a band, which allows at most ``k`` differing shingles.
   With more than ``k`` parts, two linked texts agree in at least one; texts are joined on equal parts.  Parts with one
   shingle or none are equal by chance too often.  A band has some parts to spare, so texts may leave those
   out; the few texts with more of them than the band has to spare keep them all.
3. *Check.* Candidates whose sketches differ in too many bits go; the others are compared shingle by shingle.

A part that many texts share is not expanded into pairs: its texts are first compared with a few of them, and only
texts still in different groups are compared with each other.  No link between different groups is lost.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordbond.llm.components import connected_components
from wordbond.llm.words import BLANK_SEPARATED, TextSlice, mix, slices, span_hashes, split_words
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

SKETCH_WORDS = 16  # of 64 bits
SPARE_PARTS = 0.1  # more parts than needed, as a share
LEADERS = 4  # texts of a shared part that all its others are compared with first
REMEMBERED_SETS = 1_000_000


def shingle_sets(texts: TextSlice, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, and for every row where its hashes begin.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = split_words(texts, BLANK_SEPARATED)
    counts = np.diff(words.row_offsets)
    first, hashes = words.windows(shingle_words)
    short = np.flatnonzero((counts > 0) & (counts < shingle_words))
    row = np.concatenate([words.row[first], short])
    hashes = np.concatenate([hashes, span_hashes(words.hash, words.row_offsets[short], words.row_offsets[short + 1])])
    order = np.argsort(hashes)
    narrow = np.uint16 if len(texts) <= 2**16 else np.int64  # NumPy sorts short integers in linear time
    order = order[np.argsort(row[order].astype(narrow), kind="stable")]
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Parity of the shingles that fall on each bit, one row of 64-bit words for every set."""
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bits = SKETCH_WORDS * 64
    place = row * bits + (mix(hashes) % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=(len(offsets) - 1) * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, bits), axis=1).view(np.int64)


def part_keys(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys (row, key) of the sketch parts, in each set's own size band and the next one.

    Linked sets are at most one band apart, as a band's largest size is 100 / ``percent`` times its smallest.
    """
    sizes = np.diff(offsets)
    limits = np.cumprod(np.full(200, 100 / percent))
    own_band = np.searchsorted(limits, sizes, "right")
    rows, keys = [], []
    for band in (own_band, own_band + 1):
        largest = np.ceil(limits[band]) - 1
        differing = np.floor(2 * largest * (100 - percent) / (100 + percent) + 1e-9).astype(np.int64)
        spare = np.ceil(SPARE_PARTS * differing).astype(np.int64)
        # Sets of which linked ones cannot differ need no keys: they are found by being equal.
        parts = np.where((differing > 0) & (sizes > 0), differing + 1 + spare, 0)
        part_offsets = np.concatenate([[0], np.cumsum(parts)])
        row = np.repeat(np.arange(len(sizes)), np.where(parts > 0, sizes, 0))
        used = hashes[np.repeat(parts > 0, sizes)]
        # The leading bits choose the part, so sorted hashes are in order of parts.
        part = part_offsets[row] + ((used >> np.uint64(32)) * parts[row].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        shingles = np.bincount(part, minlength=part_offsets[-1])
        value = np.zeros(part_offsets[-1], np.uint64)
        if len(part):
            begin = np.flatnonzero(np.diff(part, prepend=-1))
            value[part[begin]] = np.bitwise_xor.reduceat(used, begin)
        part_row = np.repeat(np.arange(len(sizes)), parts)
        light = np.bincount(part_row[shingles <= 1], minlength=len(sizes))
        kept = np.flatnonzero((shingles > 1) | (light > spare)[part_row])
        kept_row = part_row[kept]
        place = ((kept - part_offsets[kept_row]) << 8 | band[kept_row]).astype(np.uint64)
        rows.append(kept_row)
        keys.append(mix(value[kept] ^ mix(place)))
    return np.concatenate(rows), np.concatenate(keys).view(np.int64)


def _sketch_rows(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(id, text_key, node, size, sketch, keys) of every row; equal sets have equal nodes, empty ones none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for texts in slices(batch.column(2)):
                hashes, offsets = shingle_sets(texts, shingle_words)
                sizes = np.diff(offsets)
                nodes = span_hashes(hashes, offsets[:-1], offsets[1:]).view(np.int64)
                row, keys = part_keys(hashes, offsets, percent)
                # Copies would only repeat the keys of their first one.
                if len(seen) > REMEMBERED_SETS:
                    seen.clear()
                fresh = np.zeros(len(texts), bool)
                for i, node in enumerate(nodes.tolist()):
                    if node not in seen:
                        seen.add(node)
                        fresh[i] = True
                row, keys = row[fresh[row]], keys[fresh[row]]
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(texts) + 1)).astype(np.int32)
                sketch = sketches(hashes, offsets)
                part = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.array(nodes, mask=sizes == 0),
                        pa.array(sizes),
                        pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * SKETCH_WORDS, sketch.ravel()),
                        pa.ListArray.from_arrays(ends, keys[order]),
                    ],
                    ["id", "text_key", "node", "size", "sketch", "keys"],
                )

    id_type = docs.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, text_key long, node long, size long, sketch array<long>, keys array<long>"
    return docs.select("id", "text_key", "text").mapInArrow(run, schema)


def _may_link(percent: int) -> Column:
    """Whether sizes and differing sketch bits of sides ``a`` and ``b`` allow a link."""
    differing = reduce(
        add, (F.bit_count(F.col("a.sketch")[i].bitwiseXOR(F.col("b.sketch")[i])) for i in range(SKETCH_WORDS))
    )
    smaller, larger = F.least("a.size", "b.size"), F.greatest("a.size", "b.size")
    return (100 * smaller >= percent * larger) & (
        (100 + percent) * differing <= (100 - percent) * (F.col("a.size") + F.col("b.size"))
    )


def _hash_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """(node, members) for texts(node, text): the sorted 64-bit hashes as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                hashes, offsets = shingle_sets(texts, shingle_words)
                members = [hashes[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                nodes = batch.column(0).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([nodes, pa.array(members, pa.binary())], ["node", "members"])

    return texts.select("node", "text").mapInArrow(run, "node long, members binary")


def _linked(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, a_members, b_members) that share enough shingles, as (a, b)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(batch.column(2), batch.column(3)):
                a, b = (np.frombuffer(side.as_buffer(), np.uint64) for side in (one, other))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return pairs.select("a", "b", "a_members", "b_members").mapInArrow(run, "a long, b long")


def overlap_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (id, n_shingles, component_id) for every row of ``docs``.

    Two texts are linked when their common shingles are at least ``percent`` of all shingles that either has; groups are
    whatever links connect, and ``component_id`` is the smallest id of the group.  Words are separated by ASCII white
    space, A-Z count as a-z.  Null, empty and blank texts have no shingles and are linked with nothing.
    Equal texts always share a group.  Rows with a null id get the group's smallest known id, null if there
    is none.  Repeated rows are kept; other columns are ignored.
    """
    if not 50 <= percent < 100:
        raise ValueError("percent must be at least 50 and less than 100")
    folder = work_dir(docs.sparkSession, "overlap")
    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    rows = save_and_reload(_sketch_rows(texts, shingle_words, percent), f"{folder}/sketches")
    sets = rows.where("node is not null").groupBy("node").agg(
        F.min("id").alias("smallest"), F.min("text_key").alias("text_key"), F.max("size").alias("size"), F.first("sketch").alias("sketch")
    )
    sets = save_and_reload(sets, f"{folder}/sets")
    sketch_of = sets.select("node", "size", "sketch")

    same_key = Window.partitionBy("key")
    parts = rows.where("node is not null").select("node", F.explode("keys").alias("key"))
    met = parts.select("key", "node", F.min("node").over(same_key).alias("first"), F.max("node").over(same_key).alias("last"))
    met = save_and_reload(met.where("first < last").select("key", "node").distinct(), f"{folder}/met")

    def checked(pairs: DataFrame, name: str) -> DataFrame:
        pairs = save_and_reload(pairs, f"{folder}/{name}_candidates")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        found = texts.join(sets.join(wanted, "node", "left_semi").select("node", "text_key"), "text_key")
        members = _hash_sets(found.dropDuplicates(["node"]), shingle_words)
        members = save_and_reload(members, f"{folder}/{name}_members")
        both = pairs.join(members.toDF("a", "a_members"), "a").join(members.toDF("b", "b_members"), "b")
        return save_and_reload(_linked(both, percent), f"{folder}/{name}_links")

    ranked = met.withColumn("place", F.row_number().over(same_key.orderBy("node")))
    leaders = ranked.where(F.col("place") <= LEADERS).select("key", F.col("node").alias("leader"))
    led = met.join(leaders, "key").where("leader < node").select("leader", "node").distinct()
    led = led.join(sketch_of.alias("a"), F.col("leader") == F.col("a.node")).join(sketch_of.alias("b"), led["node"] == F.col("b.node"))
    links = checked(led.where(_may_link(percent)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")), "first")
    roots = connected_components(links)

    placed = met.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    split = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = placed.join(split, "key", "left_semi").join(sketch_of, "node")
    apart = save_and_reload(apart, f"{folder}/apart")
    across = (F.col("a.key") == F.col("b.key")) & (F.col("a.node") < F.col("b.node")) & (F.col("a.root") != F.col("b.root"))
    others = apart.alias("a").join(apart.alias("b"), across & _may_link(percent))
    others = others.select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    more = checked(others.join(links, ["a", "b"], "left_anti"), "other")
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))

    grouped = sets.select("node", "smallest").join(roots, "node", "left")
    grouped = grouped.select("node", "smallest", F.coalesce("root", "node").alias("root"))
    first = grouped.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = grouped.join(first, "root").select("node", "component_id")
    known = rows.select("id", "size", "node").join(groups, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return known.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"))


def overlap_report(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document by 4-word shingles of which 85 % agree: doc_id, n_shingles, component_id."""
    return overlap_groups(spark.read.parquet(f"{tables}/documents.parquet"), shingle_words=4, percent=85)
