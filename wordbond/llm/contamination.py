"""Finding benchmark passages in training documents by winnowing.

A document word is *hit* when it lies in a run of 13 consecutive words that some benchmark item has too
(an item of fewer words is one run of its own length).  Winnowing finds those runs without comparing
texts: of every 8 consecutive 6-word hashes only the smallest is kept as a fingerprint, on both sides,
so any shared run of 8 + 6 - 1 = 13 words is sure to share a fingerprint.  Around each shared fingerprint
the document's 13-word runs are then hashed whole and joined with those of the benchmark.

Documents are screened against a bit map of the benchmark's fingerprints and runs.  Its size is
fixed, so it can always be sent to every worker; a larger benchmark only lets more rows through to the
join, which decides.  Runs are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.words import ALPHANUMERIC, Words, mix, slices, split_words
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

WINDOW_WORDS = 13
GRAM_WORDS = 6
GRAMS_PER_WINDOW = WINDOW_WORDS - GRAM_WORDS + 1
SCREEN_BITS = 1 << 26
HIT_SHARE = 20  # contaminated if at least one word in so many is hit


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the n-grams kept: the last smallest of every run of GRAMS_PER_WINDOW."""
    first, grams = words.windows(GRAM_WORDS)
    if len(first) == 0:
        return first, grams
    # A window's n-grams are neighbours in `first` exactly if the last one starts that many words later.
    runs = np.flatnonzero(first[GRAMS_PER_WINDOW - 1 :] - first[: len(first) - GRAMS_PER_WINDOW + 1] == GRAMS_PER_WINDOW - 1)
    best = runs.copy()
    for step in range(1, GRAMS_PER_WINDOW):
        best = np.where(grams[runs + step] <= grams[best], runs + step, best)
    kept = np.unique(best)
    return first[kept], grams[kept]


def _screen_slots(hashes: np.ndarray, size: int) -> np.ndarray:
    """Place in the bit map of a hash of ``size`` words."""
    return mix(hashes + np.uint64(size)) % np.uint64(SCREEN_BITS)


def _benchmark_hashes(benchmark: DataFrame) -> DataFrame:
    """Rows (id, n_words, kind, hash): fingerprints (kind 0) and runs of words (kind = their length)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                lengths = np.diff(words.row_offsets)
                found = [(0, *winnow(words)), (WINDOW_WORDS, *words.windows(WINDOW_WORDS))]
                for size in np.unique(lengths[(lengths > 0) & (lengths < WINDOW_WORDS)]).tolist():
                    first, hashes = words.windows(size)
                    whole = lengths[words.row[first]] == size
                    found.append((size, first[whole], hashes[whole]))
                for kind, first, hashes in found:
                    rows = words.row[first] + texts.first_row
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(rows)),
                            pa.array(np.full(len(first), kind, np.int32)),
                            pa.array(hashes.view(np.int64)),
                            pa.array(_screen_slots(hashes, kind).astype(np.int64)),
                        ],
                        ["id", "size", "hash", "slot"],
                    )

    return benchmark.mapInArrow(run, "id string, size int, hash long, slot long")


def _bit_map(slots: DataFrame) -> np.ndarray:
    """SCREEN_BITS bits, set where ``slots(slot)`` says; 8 MB however many rows there are."""
    place = F.col("slot") + 1  # Spark numbers the bits of a bit map from 1
    buckets = slots.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    screen = np.zeros(SCREEN_BITS // 8, np.uint8)
    for bucket, bits in buckets.toLocalIterator():
        begin = (bucket - 1) * len(bits)
        screen[begin : begin + len(bits)] = np.frombuffer(bits, np.uint8)
    return screen


def _suspect_runs(words: Words, screen: np.ndarray, short_sizes: list[int]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of words (size, first words, hashes) that may be in the benchmark; no run that is in it is missing."""

    def known(hashes: np.ndarray, size: int) -> np.ndarray:
        slots = _screen_slots(hashes, size)
        return (screen[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1

    found = []
    first, grams = winnow(words)
    seeds = first[known(grams, 0)]
    if len(seeds):
        near = np.zeros(len(words.hash) + GRAMS_PER_WINDOW, bool)
        for step in range(GRAMS_PER_WINDOW):
            near[seeds - step] = True  # a negative place wraps into the spare ones at the end
        first, hashes = words.windows(WINDOW_WORDS)
        chosen = near[first]
        found.append((WINDOW_WORDS, first[chosen], hashes[chosen]))
    found += [(size, *words.windows(size)) for size in short_sizes]
    out = []
    for size, first, hashes in found:
        chosen = known(hashes, size)
        out.append((size, first[chosen], hashes[chosen]))
    return out


RUN_TYPE = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("hash", pa.int64())])


def _screen_documents(docs: DataFrame, screen: np.ndarray, short_sizes: list[int]) -> DataFrame:
    """Rows (id, n_words, runs) of documents(id, text): their words, and the runs that may be in the benchmark."""
    shared = docs.sparkSession.sparkContext.broadcast(screen)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                runs = _suspect_runs(words, shared.value, short_sizes)
                size = np.concatenate([np.full(len(first), size) for size, first, _ in runs] or [np.zeros(0, int)])
                first = np.concatenate([first for _, first, _ in runs] or [np.zeros(0, int)])
                hashes = np.concatenate([hashes for *_, hashes in runs] or [np.zeros(0, np.uint64)])
                order = np.argsort(first, kind="stable")
                size, first, hashes = size[order], first[order], hashes[order]
                start = first - words.row_offsets[np.searchsorted(words.row_offsets, first, "right") - 1]
                columns = [pa.array(start.astype(np.int32)), pa.array((start + size).astype(np.int32)), pa.array(hashes.view(np.int64))]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(first, words.row_offsets).astype(np.int32)),
                    pa.StructArray.from_arrays(columns, fields=list(RUN_TYPE)),
                )
                ids = batch.column(0).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(words.row_offsets)), lists], ["id", "n_words", "runs"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_words long, runs array<struct<start: int, stop: int, hash: long>>")


def _covered(spans: str) -> Column:
    """Number of words in the union of sorted spans (start, stop)."""
    return F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(F.lit(0), span["stop"] - F.greatest(span["start"], done["reach"]))).alias("words"),
            F.greatest(done["reach"], span["stop"]).alias("reach"),
        ),
        lambda done: done["words"],
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row (id, n_words, spans, items, n_hit, contaminated) for every row of ``docs``.

    ``spans`` are the word ranges (start, stop) found in the benchmark, ``items`` the ids, sorted as strings, of the
    items they come from, ``n_hit`` the words they cover.  A document is contaminated if at least one
    word in 20 is hit.  Null and empty texts have no words and are clean; items without words match nothing;
    an item with a null id marks words but is not listed.  Repeated rows are kept.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "contamination")
    items = benchmark.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).cast("string").alias("text"))
    known = save_and_reload(_benchmark_hashes(items), f"{folder}/benchmark")
    sizes = known.where(F.col("size").between(1, WINDOW_WORDS - 1)).select("size").distinct()
    short_sizes = sorted(row["size"] for row in sizes.collect())  # twelve lengths at most
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    screened = _screen_documents(texts, _bit_map(known.select("slot")), short_sizes)
    screened = save_and_reload(screened.withColumn("row", F.monotonically_increasing_id()), f"{folder}/documents")

    runs = known.where("size > 0").groupBy("size", "hash").agg(F.collect_set("id").alias("items"))
    suspects = screened.select("row", F.inline("runs")).withColumn("size", F.col("stop") - F.col("start"))
    hits = (
        suspects.join(runs, ["size", "hash"])
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )
    n_hit = F.coalesce(_covered("spans"), F.lit(0).cast("long"))
    return (
        screened.drop("runs")
        .join(hits, "row", "left")
        .withColumn("n_hit", n_hit)
        .select(
            F.col("id").alias(id_col),
            "n_words",
            F.coalesce("spans", F.array().cast("array<struct<start: int, stop: int>>")).alias("spans"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            "n_hit",
            ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        )
    )


def contamination_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    found = find_contamination(
        spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )
