"""Keeping documents by the share of their lines that read like content.

Fixed rules first reject texts that are very short or repeat themselves.  For the rest, a linear-chain conditional
random field labels every line as content or boilerplate: a line's own look counts, and so does the label of the
line before it.  Viterbi decoding finds the best labelling, and a document stays if at least half of its
words are in content lines.

The field is fitted on whole documents marked good or bad, each line taking its document's mark.  Good lines in bad
documents blur that little, as most lines that look like them are in good ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.words import BLANK_SEPARATED, LINES, TextSlice, Words, mix, slices, split_words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 4000
TRAINING_LINES = 2000

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
UPPER = np.zeros(256, bool)
UPPER[ord("A") : ord("Z") + 1] = True
LETTER = np.zeros(256, bool)
LETTER[[b for b in range(256) if b >= 0x80 or chr(b).isalpha()]] = True
MARK = np.zeros(256, bool)
MARK[list(b"!?=/\\_~^+{}[]")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["bias", "symbols a word", "many symbols", "other marks a word", "capitals a letter", "repeated", "seen before", "short"]


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` over every span."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[ends] - total[starts]


def _later_copies(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks every hash that its row had before."""
    keys = mix(hashes + rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def _repeated_words(words: Words) -> np.ndarray:
    """Marks the words that lie in a window of REPEAT_WINDOW words found twice or more in their row."""
    first, hashes = words.windows(REPEAT_WINDOW)
    keys = mix(hashes + words.row[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    first = first[counts[which] > 1]
    steps = np.zeros(len(words.hash) + 1, np.int64)
    steps[first] += 1
    steps[first + REPEAT_WINDOW] -= 1
    return np.cumsum(steps[:-1]) > 0


@dataclass
class Lines:
    """Lines with a word, of all rows of a slice: features, number of words, and where each row's begin."""

    features: np.ndarray
    n_words: np.ndarray
    row_offsets: np.ndarray


def measure(texts: TextSlice) -> tuple[dict[str, np.ndarray], Lines]:
    """The counts of every row that the fixed rules use, and the lines that the field labels."""
    words = split_words(texts, BLANK_SEPARATED, ignore_case=False)
    lines = split_words(texts, LINES, ignore_case=False)
    data, begin, end = texts.data, texts.offsets[:-1], texts.offsets[1:]
    repeated = _repeated_words(words)

    first = np.searchsorted(words.start, lines.start)
    last = np.searchsorted(words.start, lines.end)
    full = last > first
    start, stop, first, last = lines.start[full], lines.end[full], first[full], last[full]
    rows = lines.row[full]
    row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    copies = _later_copies(rows, lines.hash[full])

    counts = {
        "n_words": np.diff(words.row_offsets),
        "word_chars": _sums(BLANK_SEPARATED[data] & ((data & 0xC0) != 0x80), begin, end),
        "n_symbols": _sums(SYMBOL[data], begin, end),
        "n_dup_lines": _sums(copies, row_offsets[:-1], row_offsets[1:]),
        "n_repeat_words": _sums(repeated, words.row_offsets[:-1], words.row_offsets[1:]),
    }
    n_words = last - first
    twice = np.zeros(len(words.hash), bool)  # the word before is the same
    twice[1:] = words.hash[1:] == words.hash[:-1]
    features = np.stack(
        [
            np.ones(len(n_words)),
            np.minimum(_sums(SYMBOL[data], start, stop) / n_words, 3),
            (_sums(SYMBOL[data], start, stop) > 0.2 * n_words).astype(float),
            np.minimum(_sums(MARK[data], start, stop) / n_words, 3),
            _sums(UPPER[data], start, stop) / np.maximum(_sums(LETTER[data], start, stop), 1),
            _sums(repeated | twice, first, last) / n_words,
            copies.astype(float),
            (n_words < 4).astype(float),
        ],
        axis=1,
    )
    return counts, Lines(features, n_words, row_offsets)


@dataclass
class LineField:
    """A linear-chain conditional random field with the labels boilerplate (0) and content (1)."""

    emission: np.ndarray  # weight of each feature for content against boilerplate
    stay: float = 0.0  # weight of a line having the label of the line before it

    def decode(self, features: np.ndarray) -> np.ndarray:
        """Viterbi: the labels of one document's lines with the highest total weight."""
        scores = (features @ self.emission).tolist()
        junk, content, back = 0.0, scores[0], []
        for score in scores[1:]:
            back.append((content > junk + self.stay, content + self.stay >= junk))
            junk, content = max(junk + self.stay, content), max(content + self.stay, junk) + score
        label = content >= junk
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return np.array(labels[::-1], bool)

    @classmethod
    def fit(cls, documents: list[tuple[np.ndarray, bool]], rounds: int = 300, rate: float = 0.1) -> LineField:
        """Maximum likelihood with a small penalty, by gradient steps; documents are (line features, label)."""
        documents = sorted((d for d in documents if len(d[0])), key=lambda d: -len(d[0]))
        weights = np.zeros(len(FEATURES) + 1)
        if not documents or len({label for _, label in documents}) < 2:
            weights[0] = 1.0  # nothing to tell apart: every line is content
            return cls(weights[:-1])
        sizes = np.array([len(f) for f, _ in documents])
        gold = np.array([label for _, label in documents], float)
        # Step t of all documents that have one: documents are sorted by length, so those come first.
        steps = [np.stack([f[t] for f, _ in documents[: int((sizes > t).sum())]]) for t in range(sizes[0])]
        total, speed = sizes.sum(), np.zeros_like(weights)
        spread = np.zeros_like(weights)
        for done in range(1, rounds + 1):
            emission, stay = weights[:-1], weights[-1]
            scores = [step @ emission for step in steps]
            # Log weight of all labellings up to, and after, a line that has each label.
            ahead = [np.stack([np.zeros(len(scores[0])), scores[0]])]
            for score in scores[1:]:
                junk, content = ahead[-1][:, : len(score)]
                ahead.append(np.stack([np.logaddexp(junk + stay, content), np.logaddexp(content + stay, junk) + score]))
            after = [np.zeros((2, len(score))) for score in scores]
            gradient = np.zeros_like(weights)
            for t in range(len(steps) - 1, -1, -1):
                known = len(scores[t + 1]) if t + 1 < len(steps) else 0
                if known:
                    junk, content = after[t + 1][0], after[t + 1][1] + scores[t + 1]
                    after[t][:, :known] = np.logaddexp(junk + stay, content), np.logaddexp(content + stay, junk)
                    whole = np.logaddexp(*(ahead[t] + after[t]))[:known]
                    same = np.logaddexp(ahead[t][0, :known] + junk, ahead[t][1, :known] + content) + stay
                    gradient[-1] += (1 - np.exp(same - whole)).sum()
                both = ahead[t] + after[t]
                gradient[:-1] += (gold[: len(scores[t])] - np.exp(both[1] - np.logaddexp(*both))) @ steps[t]
            gradient = gradient / total - 1e-4 * weights
            speed, spread = 0.9 * speed + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
            weights = weights + rate * speed / (1 - 0.9**done) / (np.sqrt(spread / (1 - 0.99**done)) + 1e-8)
        return cls(weights[:-1], float(weights[-1]))


def fit_line_field(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LineField:
    """Fit the field on at most about ``max_documents`` labelled documents, chosen by a hash of their id.

    Of each the first TRAINING_LINES lines count.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows where either is null are left out.
    """
    marks = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    share = min(1.0, max_documents / max(marks.count(), 1))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                _, lines = measure(texts)
                rows = [lines.features[a : min(b, a + TRAINING_LINES)].ravel() for a, b in zip(lines.row_offsets, lines.row_offsets[1:])]
                quality = batch.column(1).slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), quality], ["lines", "quality"])

    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    texts = texts.select("text", F.col("quality").cast("int"))
    rows = texts.mapInArrow(run, "lines array<double>, quality int").collect()
    return LineField.fit([(np.array(r["lines"]).reshape(-1, len(FEATURES)), r["quality"] == 1) for r in rows])


def judge_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, counts, content_share, base_failed, kept) for every row of ``docs``.

    ``content_share`` is the share of words in lines labelled content, 0 for texts without words.  Those, null
    texts included, fail the fixed rules.  Repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                counts, lines = measure(texts)
                share = np.zeros(len(texts))
                for row, (a, b) in enumerate(zip(lines.row_offsets.tolist(), lines.row_offsets[1:].tolist())):
                    if b > a:
                        content = field.decode(lines.features[a:b])
                        share[row] = lines.n_words[a:b][content].sum() / lines.n_words[a:b].sum()
                columns = [batch.column(0).slice(texts.first_row, len(texts)), *(pa.array(counts[c]) for c in COUNTS), pa.array(share)]
                yield pa.RecordBatch.from_arrays(columns, ["id", *COUNTS, "content_share"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = [f"id {rows.schema['id'].dataType.simpleString()}", *(f"{c} long" for c in COUNTS), "content_share double"]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        rows.mapInArrow(run, ", ".join(fields))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("content_share") >= CONTENT_SHARE))
        .withColumnRenamed("id", id_col)
    )


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """For every document the figures of the quality rules and whether it is kept."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return judge_quality(docs, fit_line_field(docs, spark.read.parquet(f"{tables}/labels.parquet")))
