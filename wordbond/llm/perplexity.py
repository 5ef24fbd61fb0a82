"""Log probabilities of texts from a bigram model kept in Bloom filters.

The filters do not hold counts but steps of log frequency: an n-gram whose frequency reaches step 3 is entered
as (n-gram, 1), (n-gram, 2) and (n-gram, 3).  Probing for ever higher steps, by halving, finds the quantised
frequency again.  A word's probability mixes two of them: its frequency after the word before it, which counts the more the
better that word is known, and its frequency anywhere.

Every word and pair of the training texts is entered.  Each filter holds one range of the n-grams' hashes, and their
number grows with the training texts, not their size.  All occurrences in a range meet in one task, which counts them and
enters them at once.  Workers get the filters in groups of bounded size and probe one group after another, so
no worker ever holds the whole model.

For comparison every text also gets the log probability of an add-half unigram model with exact counts.  Counts of frequent
words, bounded by their share, are sent to the workers; those of rare words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.words import BLANK_SEPARATED, TextSlice, mix, slices, split_words
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload

COUNTED_SHARE = 2.5e-7  # words whose exact counts are sent to workers: four million at most
# A word seen c times lends its followers the weight t / (t + TRUST_AT), where t is c to the power TRUST_GROWTH.
TRUST_GROWTH, TRUST_AT = 0.3, 10.0
PROBES = 6
BITS_PER_ENTRY = 10
MIN_FILTERS = 32
FILTER_ENTRIES = 2_000_000
ENTERED_AT_ONCE = 250_000
GROUP_BYTES = 64 << 20  # filters that a worker holds at a time
END = np.uint64(0x5DEECE66D)  # the token after the last word of a text, and before the first
TALLY_TOKENS = 500_000
SCORED_TOKENS = 1_000_000  # looked up together, so that each group of filters is loaded once for them


def tokens_of(texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of every row, each row closed by END, and where the rows begin."""
    words = split_words(texts, BLANK_SEPARATED)
    return np.insert(words.hash, words.row_offsets[1:], END), words.row_offsets + np.arange(len(texts) + 1)


def before(tokens: np.ndarray) -> np.ndarray:
    """The token before each token; before a row's first word that is an END."""
    return np.concatenate([[END], tokens[:-1]])


def pair_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


class FrequencyFilter:
    """A Bloom filter of (key, step) entries for every step up to the key's own."""

    def __init__(self, keys: np.ndarray, steps: np.ndarray):
        self.steps = int(steps.max(initial=0))
        self.bits = np.zeros(int(steps.sum()) * BITS_PER_ENTRY // 8 + 8, np.uint8)
        for step in range(1, self.steps + 1):
            keys = keys[steps >= step]
            steps = steps[steps >= step]
            for start in range(0, len(keys), ENTERED_AT_ONCE):
                for place in self._places(keys[start : start + ENTERED_AT_ONCE], step):
                    np.bitwise_or.at(self.bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    @classmethod
    def stored(cls, steps: int, bits: bytes) -> FrequencyFilter:
        loaded = cls.__new__(cls)
        loaded.steps, loaded.bits = steps, np.frombuffer(bits, np.uint8)
        return loaded

    def _places(self, keys: np.ndarray, step: np.ndarray | int) -> Iterator[np.ndarray]:
        one = mix(keys + np.asarray(step, np.uint64) * np.uint64(0xD1342543DE82EF95))
        two = one >> np.uint64(32) | np.uint64(1)
        for probe in range(PROBES):
            yield (one + np.uint64(probe) * two) % np.uint64(len(self.bits) * 8)

    def _has(self, keys: np.ndarray, step: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in self._places(keys, step):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def step(self, keys: np.ndarray) -> np.ndarray:
        """The highest step entered for each key, 0 for unknown ones."""
        low, high = np.zeros(len(keys), np.int64), np.full(len(keys), self.steps)
        # Most keys are unknown: ask for the first step alone, and search only where it is there.
        open_keys = np.flatnonzero(self._has(keys, np.ones(len(keys), np.int64))) if self.steps else np.zeros(0, int)
        low[open_keys] = 1
        while len(open_keys):
            open_keys = open_keys[low[open_keys] < high[open_keys]]
            middle = (low[open_keys] + high[open_keys] + 1) // 2
            found = self._has(keys[open_keys], middle)
            low[open_keys] = np.where(found, middle, low[open_keys])
            high[open_keys] = np.where(found, high[open_keys], middle - 1)
        return low


def _range_of(keys: np.ndarray, filters: int) -> np.ndarray:
    """Which of ``filters`` equal ranges of hashes each key is in."""
    return ((keys >> np.uint64(32)) * np.uint64(filters) >> np.uint64(32)).astype(np.int64)


def _passing_value(shared: Broadcast) -> list[FrequencyFilter]:
    """Value of a broadcast that the worker does not keep: asked again, it is read from the local disk again."""
    value = shared.value
    if getattr(shared, "_path", None):
        vars(shared).pop("_value", None)
    return value


@dataclass
class FrequencyTable:
    """Filters of neighbouring ranges of keys, in groups."""

    groups: list[Broadcast]
    filters: int

    def steps(self, keys: np.ndarray) -> np.ndarray:
        """The quantised frequency of every key, 0 for unknown ones."""
        steps = np.zeros(len(keys), np.uint8)
        numbers = _range_of(keys, self.filters)
        order = np.argsort(numbers, kind="stable")
        bounds = np.searchsorted(numbers[order], np.arange(self.filters + 1))
        number = 0
        for group in self.groups:
            for part in group.value if len(self.groups) == 1 else _passing_value(group):
                asked = order[bounds[number] : bounds[number + 1]]
                steps[asked] = part.step(keys[asked])
                number += 1
        return steps


@dataclass
class LanguageModel:
    """Frequencies of words, two steps for every doubling, and of pairs, one step for every doubling."""

    words: FrequencyTable
    pairs: FrequencyTable
    word_scale: float  # makes the quantised frequencies of known words add up to their true total
    mass: float

    def log_probability(self, tokens: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the token before it."""
        distinct, which = np.unique(np.append(tokens, END), return_inverse=True)
        step = self.words.steps(distinct)[which].astype(float)
        step, first = step[:-1], np.concatenate([step[-1:], step[:-2]])
        both = self.pairs.steps(pair_key(before(tokens), tokens)).astype(float)
        anywhere = np.where(step > 0, self.word_scale * (2.0 ** ((step - 1) / 2) + 0.5), 0.5) / self.mass
        # The pair's count rounded down over the word's count rounded up: followers never add up to more than one.
        after = np.where((both > 0) & (first > 0), 2.0 ** (both - 1 - first / 2), 0.0)
        trust = np.where(first > 0, 2.0 ** ((first - 1) / 2 * TRUST_GROWTH), 0.0)
        trust = trust / (trust + TRUST_AT)
        return np.log10(np.minimum(trust * after + (1 - trust) * anywhere, 1.0))


def _steps_of(counts: np.ndarray, per_doubling: int) -> np.ndarray:
    """1 for a count of one, and ``per_doubling`` more for every doubling."""
    return np.floor(per_doubling * np.log2(counts) + 1e-9).astype(np.int64) + 1


def _build_table(counts: DataFrame, most_entries: int, per_doubling: int, folder: str) -> FrequencyTable:
    """Filters of all keys in ``counts(key, n)``, which may list a key more than once."""
    filters = MIN_FILTERS + most_entries // FILTER_ENTRIES

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()) for batch in batches if batch.num_rows]
        if not parts:
            return
        keys, times = (np.concatenate(column) for column in zip(*parts))
        parts.clear()
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, times = keys[begin], np.add.reduceat(times, begin)
        built = FrequencyFilter(keys, _steps_of(times, per_doubling))
        number = int(_range_of(keys[:1], filters)[0])
        yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([built.steps]), pa.array([built.bits.tobytes()])], ["number", "steps", "bits"])

    number = F.shiftright(F.shiftrightunsigned("key", 32) * F.lit(filters).cast("long"), 32).cast("int")
    ranges = counts.select("key", "n").repartitionById(filters, number)
    saved = save_and_reload(ranges.mapInArrow(build, "number long, steps long, bits binary"), folder)

    sizes = {row["number"]: row["size"] for row in saved.select("number", F.length("bits").alias("size")).collect()}
    nothing = FrequencyFilter(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    groups, start = [], 0
    while start < filters:
        end, size = start, 0
        while end < filters and (end == start or size + sizes.get(end, 0) <= GROUP_BYTES):
            size += sizes.get(end, 0)
            end += 1
        group = [nothing] * (end - start)
        for row in saved.where(F.col("number").between(start, end - 1)).toArrow().to_pylist():
            group[row["number"] - start] = FrequencyFilter.stored(row["steps"], row["bits"])
        groups.append(saved.sparkSession.sparkContext.broadcast(group))
        start = end
    return FrequencyTable(groups, filters)


def _count(texts: DataFrame, pairs: bool) -> DataFrame:
    """(key, n) of the tokens of texts(text), or of neighbouring ones; a key comes once for every block of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["key", "n"])

        for batch in batches:
            for part in slices(batch.column(0)):
                tokens, _ = tokens_of(part)
                waiting.append(pair_key(before(tokens), tokens) if pairs else tokens)
                if sum(map(len, waiting)) >= TALLY_TOKENS:
                    yield flush()
        if waiting:
            yield flush()

    return texts.mapInArrow(run, "key long, n long")


def _to_numpy(rows: DataFrame) -> list[np.ndarray]:
    """Columns of a result whose size is bounded."""
    return [column.to_numpy().view(np.uint64) for column in rows.toArrow().columns]


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    Both scores are log10 probabilities of the whole text, by the exact unigram model and by the filters.  A text's
    tokens are its words, A-Z in lower case, and one end; null and empty texts have just the end.  ``n_known`` counts
    tokens found in ``training(text)``, which has ``train_tokens``.  Repeated rows are kept.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "perplexity")
    corpus = training.select(F.col(text_col).cast("string").alias("text"))
    counts = save_and_reload(_count(corpus, pairs=False).groupBy("key").agg(F.sum("n").alias("n")), f"{folder}/words")
    step = F.floor(2 * F.log2("n") + 1e-9) + 1
    sums = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.count("*").alias("distinct"),
        F.coalesce(F.sum(step), F.lit(0)).alias("entries"),
        F.coalesce(F.sum(F.pow(F.lit(2.0), (step - 1) / 2) + 0.5), F.lit(1.0)).alias("quantised"),
    ).first()
    total, distinct = int(sums["total"]), int(sums["distinct"])
    all_mass = total + 0.5 * (distinct + 1)
    words, word_counts = _to_numpy(counts.where(F.col("n") >= COUNTED_SHARE * total).select("key", "n"))
    order = np.argsort(words)
    words, word_counts = words[order], word_counts[order].astype(np.int64)
    model = LanguageModel(
        _build_table(counts, int(sums["entries"]), 2, f"{folder}/word_filters"),
        # A pair seen n times has at most n steps.
        _build_table(_count(corpus, pairs=True), total, 1, f"{folder}/pair_filters"),
        (total + 0.5 * distinct) / sums["quantised"],
        all_mass,
    )
    shared = spark.sparkContext.broadcast((words, np.log10((word_counts + 0.5) / all_mass)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, logs = shared.value
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            scores = model.log_probability(np.concatenate([tokens for _, tokens, _ in waiting]))
            for ids, tokens, rows in waiting:
                score, scores = scores[: len(tokens)], scores[len(tokens) :]
                place = np.minimum(np.searchsorted(known_words, tokens), max(len(known_words) - 1, 0))
                counted = known_words[place] == tokens if len(known_words) else np.zeros(len(tokens), bool)
                base = np.zeros(len(tokens))
                base[counted] = logs[place[counted]]
                sums = [np.add.reduceat(v, rows[:-1]) for v in (counted.astype(np.int64), base, score)]
                row = np.repeat(np.arange(len(ids)), np.diff(rows))[~counted]
                offsets = np.searchsorted(row, np.arange(len(ids) + 1)).astype(np.int32)
                rare = pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[~counted].view(np.int64)))
                columns = [pa.array(np.diff(rows)), *map(pa.array, sums), rare]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["id", "n_tokens", "counted", "base", "score", "rare"])
            waiting.clear()

        for batch in batches:
            for part in slices(batch.column(1)):
                waiting.append((batch.column(0).slice(part.first_row, len(part)), *tokens_of(part)))
                if sum(len(tokens) for _, tokens, _ in waiting) >= SCORED_TOKENS:
                    yield from flush()
        if waiting:
            yield from flush()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    fields = f"id {kind}, n_tokens long, counted long, base double, score double, rare array<long>"
    scored = texts.mapInArrow(run, fields).withColumn("row", F.monotonically_increasing_id())
    scored = save_and_reload(scored, f"{folder}/texts")

    seen = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(counts, "key", "left")
        .groupBy("row")
        .agg(
            F.count_if(seen > 0).alias("rare_known"), F.sum(F.log10((seen + 0.5) / all_mass)).alias("rare_base")
        )
    )
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("counted") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0))).alias("base_score"),
        "score",
    )


def perplexity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document; a fifth of them, by a checksum of the id, is held out from the model."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
