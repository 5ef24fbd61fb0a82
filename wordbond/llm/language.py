"""Language identification, words first.

A word the model knows scores by its log frequency in every language.  For a word it does not know, its
beginning, end and middle are looked up as character n-grams: the longest size that is known anywhere in the word
decides, down to single letters.  A text's language is the one with the highest total over all of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.words import slices

TRAINING_DOCUMENTS = 8000
MIN_WORD_COUNT = 3
MAX_GRAM = 5
UNKNOWN = "und"
CACHED_WORDS = 300_000
WORD = regex.compile(r"\p{L}+")


@dataclass
class LanguageModel:
    """For every known word and n-gram its log probability in each language, smoothed."""

    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]  # word boundaries are written as blanks
    other: np.ndarray  # a word of which nothing is known


def _log_shares(rows: list, key: str, languages: list[str]) -> dict[str, np.ndarray]:
    """Log of each language's smoothed share of occurrences, for every value of column ``key``."""
    counts = np.zeros((len(rows), len(languages)))
    for i, row in enumerate(rows):
        for lang, n in row["counts"].items():
            counts[i, languages.index(lang)] = n
    smooth = counts + 0.05
    logs = np.log(smooth / (counts.sum(axis=0) + 0.05 * max(len(rows), 1))).astype(np.float32)
    return {row[key]: log for row, log in zip(rows, logs)}


def fit_languages(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from ``labelled(text, lang)``, at most about ``max_documents`` rows chosen by a hash of the text.

    Rows with a null text or language are left out.  Words seen less than MIN_WORD_COUNT times only teach
    n-grams.
    """
    known = labelled.where("text is not null and lang is not null")
    share = min(1.0, max_documents / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    seen = chosen.select("lang", F.explode(words).alias("word")).groupBy("lang", "word").count().persist()
    languages = sorted(row["lang"] for row in seen.select("lang").distinct().collect())

    def by_language(rows: DataFrame, key: str, least: int) -> list:
        counts = rows.groupBy("lang", key).agg(F.sum("count").alias("n")).groupBy(key)
        merged = counts.agg(F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts"), F.sum("n").alias("total"))
        return merged.where(F.col("total") >= least).select(key, "counts").collect()  # bounded by the sample

    grams: dict[str, np.ndarray] = {}
    for size in range(1, MAX_GRAM + 1):
        places = F.sequence(F.lit(1), F.length("padded") - size + 1)
        cut = seen.withColumn("padded", F.concat(F.lit(" "), "word", F.lit(" "))).where(F.length("padded") >= size)
        cut = cut.select("lang", "count", F.explode(F.transform(places, lambda i: F.substring("padded", i, F.lit(size)))).alias("gram"))
        grams |= _log_shares(by_language(cut, "gram", MIN_WORD_COUNT), "gram", languages)
    model = LanguageModel(
        languages,
        _log_shares(by_language(seen, "word", MIN_WORD_COUNT), "word", languages),
        grams,
        np.zeros(len(languages), np.float32),
    )
    seen.unpersist()
    return model


class WordScores(dict):
    """Maps words to rows of a table of scores by language; unknown words are worked out when first seen."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((CACHED_WORDS + 1, len(model.languages)), np.float32)

    def backoff(self, word: str) -> np.ndarray:
        """Mean score of the word's n-grams of the longest size of which one is known."""
        padded = f" {word} "
        for size in range(min(MAX_GRAM, len(padded)), 0, -1):
            found = [self.model.grams.get(padded[i : i + size]) for i in range(len(padded) - size + 1)]
            found = [scores for scores in found if scores is not None]
            if found:
                return np.mean(found, axis=0)
        return self.model.other

    def __missing__(self, word: str) -> int:
        scores = self.model.words.get(word)
        place = len(self)
        self.table[place] = self.backoff(word) if scores is None else scores
        self[word] = place
        return place

    def total(self, words: list[str]) -> np.ndarray:
        """Score of each language, summed over all words."""
        total = np.zeros(len(self.model.languages))
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            if len(self) + len(part) > CACHED_WORDS:
                self.clear()
            total += self.table[np.fromiter(map(self.__getitem__, part), np.int64, len(part))].sum(axis=0, dtype=float)
        return total


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, lang_pred, score) for every row; ``score`` is the language's probability given the words.

    Null texts, texts without letters, and all texts if the model knows no language, get "und" and 0.  Of equally
    likely languages the first by name is taken.  Repeated rows are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = WordScores(shared.value)
        languages = shared.value.languages
        for batch in batches:
            for part in slices(batch.column(1)):
                best, chances = [], []
                for text in batch.column(1).slice(part.first_row, len(part)).to_pylist():
                    words = WORD.findall(text.lower()) if text and languages else []
                    if words:
                        total = scores.total(words)
                        best.append(languages[int(total.argmax())])
                        chances.append(float(1 / np.exp(total - total.max()).sum()))
                    else:
                        best.append(UNKNOWN)
                        chances.append(0.0)
                ids = batch.column(0).slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(best, pa.string()), pa.array(chances, pa.float64())], ["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return found.withColumnRenamed("id", id_col)


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
