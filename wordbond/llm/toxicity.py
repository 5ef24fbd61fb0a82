"""Toxicity of texts by a weighted grammar of finite-state patterns.

A first transducer reads a text and marks the words that matter: insults, threats, targets, negations and verbs
of reported speech.  The second reads the marks of one clause, from left to right, and writes what the clause
does: it insults or threatens, aims at somebody or not, and asserts, denies or reports it.  A text's score adds the weights
of the clause patterns found in it, so an insult that is denied or quoted can count less than one that is
meant, and a word outside any pattern counts nothing.

Insults are learned from labelled texts, as whole words or stems, since they inflect.  The other word lists are closed
classes of function words and a few verbs.  The weights are fitted to the labels too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.words import slices

TRAINING_DOCUMENTS = 8000
MIN_STEM = 4
MAX_STEM = 12
MIN_TEXTS = 8  # with one text in eight toxic, chance alone does this for one word in millions
MIN_RATIO = 8  # how many times more often toxic texts have an insult than others

THREATS = "kill murder stab strangle töten umbringen erschießen tuer assassiner matar asesinar".split()
TARGETS = "you your he his she her they them du dich dein ihr er sie tu toi ton vous il elle tú usted él ella ellos".split()
NEGATIONS = "not no never nobody isn't aren't nicht kein keine nie ne pas jamais ni nunca jamás".split()
REPORTS = "said says called wrote quoted sagte sagt nannte schrieb dit disait écrivit dijo dice llamó escribió".split()

# The clause transducer: its output is a deed, whether it has a target, and how it is meant.
DEEDS, AIMS, MANNERS = ("insult", "threat"), ("aimed", "loose"), ("asserted", "denied", "reported")
PATTERNS = list(product(DEEDS, AIMS, MANNERS))

CLAUSE = re.compile(r"[.!?;:\n]")
# An apostrophe ends a word, as in l'idiot, but for the negations that have one.
WORD = re.compile("|".join([*(rf"\b{word}\b" for word in NEGATIONS if "'" in word), r"[^\W\d_]+"]))


def clause_patterns(marks: list[str]) -> set[tuple[str, str, str]]:
    """Run the clause transducer over the marks of one clause.

    Its state is how the next deed would be meant: a report holds to the end of the clause, a negation until
    a deed uses it up.
    """
    manner, deeds = "asserted", []
    for mark in marks:
        if mark == "report":
            manner = "reported"
        elif mark == "negation" and manner == "asserted":
            manner = "denied"
        elif mark in DEEDS:
            deeds.append((mark, manner))
            manner = "asserted" if manner == "denied" else manner
    aim = "aimed" if "target" in marks else "loose"
    return {(deed, aim, manner) for deed, manner in deeds}


@dataclass
class ToxicityModel:
    """Insults (``stem*`` or whole words) and weights: of any text, of one with a deed, and of each clause pattern."""

    insults: list[str]
    base: float
    deed: float
    weights: dict[tuple[str, str, str], float]


class Grammar:
    """Both transducers, compiled for one list of insults."""

    def __init__(self, insults: list[str]):
        self.marks = {word: "report" for word in REPORTS} | {word: "negation" for word in NEGATIONS}
        self.marks |= {word: "target" for word in TARGETS} | {word: "threat" for word in THREATS}
        self.marks |= {word: "insult" for word in insults if not word.endswith("*")}
        self.stems = tuple(word[:-1] for word in insults if word.endswith("*"))
        # Deeds are rare: one automaton finds the places worth a closer look.
        self.deeds = ahocorasick.Automaton()
        for word in [*THREATS, *(w.rstrip("*") for w in insults)]:
            self.deeds.add_word(word, len(word))
        self.deeds.make_automaton()

    def mark(self, word: str) -> str:
        return self.marks.get(word) or ("insult" if self.stems and word.startswith(self.stems) else "")

    def patterns(self, text: str) -> set[tuple[str, str, str]]:
        """Patterns of all clauses of a text."""
        text, found, done = text.lower(), set(), 0
        for last, size in self.deeds.iter(text):
            start = last - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            begin = start
            while begin > done and not CLAUSE.match(text, begin - 1):
                begin -= 1
            end = CLAUSE.search(text, last)
            done = end.end() if end else len(text)
            found |= clause_patterns([mark for word in WORD.findall(text, begin, done) if (mark := self.mark(word))])
        return found


def _with_stems(word: str) -> Column:
    """A word itself and its stems of MIN_STEM letters and more, which end in a star."""
    sizes = F.filter(F.sequence(F.lit(MIN_STEM), F.lit(MAX_STEM)), lambda size: size <= F.length(word))
    return F.concat(F.array(word), F.transform(sizes, lambda size: F.concat(F.substring(F.col(word), F.lit(1), size), F.lit("*"))))


def _alike(one: str, other: str) -> bool:
    """Whether one begins with the other; words shorter than a stem are alike only if they are equal."""
    return one == other or (min(len(one), len(other)) >= MIN_STEM and (one.startswith(other) or other.startswith(one)))


def learn_insults(texts: DataFrame) -> list[str]:
    """Words and stems of ``texts(text, toxic)`` that toxic texts have in many places and much more often than others.

    Other texts may quote or deny an insult, or be labelled wrongly.  So a word counts by its evidence, the log-likelihood
    ratio of its texts' labels against all labels, which must reach that of MIN_TEXTS texts that are all toxic.
    Every text gives one place of the word, known by the words on either side, and equal places count once, so copied
    texts add nothing.  Of stems that begin alike the one with most evidence is kept, or the longest of several with as much.
    """
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return []
    toxic, others = sizes[1], sizes.get(0, 0)
    share = toxic / (toxic + others)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    distinct = texts.select("toxic", F.explode(F.array_distinct(words)).alias("word"))
    hits, misses = F.col("hits"), F.col("misses")
    sums = [F.sum("toxic").alias("hits"), F.sum(1 - F.col("toxic")).alias("misses")]
    counts = distinct.select("toxic", F.explode(_with_stems("word")).alias("stem")).groupBy("stem").agg(*sums)
    frequent = counts.where((hits >= MIN_TEXTS) & (hits * others >= MIN_RATIO * misses * toxic)).select("stem")
    neighbours = F.transform(
        "words", lambda word, i: F.struct(word.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("place"))
    )
    places = texts.select("toxic", F.monotonically_increasing_id().alias("row"), words.alias("words")).select("toxic", "row", F.inline(neighbours))
    places = places.where(~F.col("word").isin(THREATS + TARGETS + NEGATIONS + REPORTS))
    places = places.select("toxic", "row", "place", F.explode(_with_stems("word")).alias("stem")).join(F.broadcast(frequent), "stem")
    places = places.groupBy("toxic", "row", "stem").agg(F.min("place").alias("place"))
    counts = places.select("toxic", "stem", "place").distinct().groupBy("stem").agg(*sums).where(hits >= MIN_TEXTS)
    rows = hits + misses
    evidence = hits * F.log(hits / rows / share) + F.when(misses > 0, misses * F.log(misses / rows / max(1 - share, 1e-9))).otherwise(0.0)
    counts = counts.withColumn("evidence", F.round(evidence, 6))
    enough = F.col("evidence") >= MIN_TEXTS * math.log(1 / share) - 1e-5
    found = counts.where(enough & (hits * others >= MIN_RATIO * misses * toxic)).collect()  # bounded by the sample
    found.sort(key=lambda r: (r["evidence"], not r["stem"].endswith("*"), len(r["stem"]), r["stem"]), reverse=True)
    chosen: list[str] = []
    for row in found:
        letters = row["stem"].rstrip("*")
        if not any(_alike(letters, c.rstrip("*")) for c in chosen):
            chosen.append(row["stem"])
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn insults and pattern weights from at most about ``max_documents`` labelled documents.

    They are chosen by a hash of their id.  ``labels`` has doc_id and toxic (1 or 0); rows where either
    is null, and null texts, are left out.  Without toxic examples every text scores near 0.
    """
    marks = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, max_documents / max(marks.count(), 1))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").where("text is not null")
    texts = texts.select("text", "toxic").persist()
    insults = learn_insults(texts)
    found = _with_patterns(texts.select(F.col("toxic").alias("id"), "text"), insults)
    rows = found.groupBy("patterns", "id").count().collect()  # at most two rows for each set of patterns
    texts.unpersist()

    # Logistic regression on the clause patterns, by Newton steps with a small penalty.
    inputs = np.zeros((len(rows), 2 + len(PATTERNS)))
    for row, found_patterns in enumerate(r["patterns"] for r in rows):
        inputs[row] = [1, found_patterns > 0, *(found_patterns >> i & 1 for i in range(len(PATTERNS)))]
    toxic, counts = np.array([r["id"] for r in rows]), np.array([r["count"] for r in rows])
    # Before any label speaks, a deed is toxic, and a little less so if it is denied or reported.
    prior = np.array([-4.0, 8.0, *(0.0 if manner == "asserted" else -1.0 for *_, manner in PATTERNS)])
    weights = prior.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (counts * (toxic - chance)) - 0.1 * (weights - prior)
        bend = (inputs * (counts * chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step / max(1.0, np.abs(step).max())
    return ToxicityModel(insults, float(weights[0]), float(weights[1]), dict(zip(PATTERNS, weights[2:].tolist())))


def _with_patterns(rows: DataFrame, insults: list[str]) -> DataFrame:
    """Rows (id, patterns) of rows(id, text): the set of clause patterns, one bit for each of PATTERNS."""
    bits = {pattern: 1 << i for i, pattern in enumerate(PATTERNS)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = Grammar(insults)
        for batch in batches:
            for part in slices(batch.column(1)):
                texts = batch.column(1).slice(part.first_row, len(part)).to_pylist()
                sets = [sum(bits[p] for p in grammar.patterns(text)) if text else 0 for text in texts]
                ids = batch.column(0).slice(part.first_row, len(part))
                yield pa.RecordBatch.from_arrays([ids, pa.array(sets, pa.int32())], ["id", "patterns"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, patterns int")


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, patterns, score) for every row: names of the clause patterns found, and a score from 0 to 1.

    Null and empty texts have no patterns and the lowest score.  Repeated rows are kept.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = _with_patterns(rows, model.insults)
    named = [F.when(F.col("patterns").bitwiseAND(F.lit(1 << i)) != 0, F.lit(" ".join(p))) for i, p in enumerate(PATTERNS)]
    total = F.lit(model.base) + F.when(F.col("patterns") != 0, model.deed).otherwise(0.0)
    for i, pattern in enumerate(PATTERNS):
        total += F.when(F.col("patterns").bitwiseAND(F.lit(1 << i)) != 0, model.weights[pattern]).otherwise(0.0)
    return found.select(F.col("id").alias(id_col), F.array_compact(F.array(*named)).alias("patterns"), (1 / (1 + F.exp(-total))).alias("score"))


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "patterns")
