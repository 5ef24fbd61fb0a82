"""Jobs that connect running texts with the corpus: counts made from texts, and texts dated by the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.plans.corpus_jobs import records
from wordbond.plans.reference_sql import corpus_ctes
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload
from wordbond.sources.text_layouts import write_lines

WORD = r"\p{L}[\p{L}\p{M}]*+"
# Language codes of texts and the corpus language that dates them.
TEXT_LANGUAGES = {"en": "eng", "eng": "eng", "he": "heb", "heb": "heb"}
TIED = 1e-6
# Characters of text whose n-grams one task holds in memory, and of texts that one task dates.
COUNTED_AT_ONCE = 4_000_000
DATED_AT_ONCE = 64_000_000

DATED_TEXTS_SQL = rf"""WITH {corpus_ctes()},
c AS (SELECT lang, decade, w1 AS word, sum(occurrences) AS c FROM records WHERE w2 IS NULL
      GROUP BY lang, decade, w1 HAVING sum(occurrences) > 0),
d AS (SELECT lang, decade, sum(c) AS n, (SELECT count(DISTINCT word) FROM c AS o WHERE o.lang = c.lang) AS v
      FROM c GROUP BY lang, decade),
t AS (SELECT doc_id, CASE WHEN lang IN ('en', 'eng') THEN 'eng' WHEN lang IN ('he', 'heb') THEN 'heb' END AS lang,
             unnest(regexp_extract_all(text, '\p{{L}}[\p{{L}}\p{{M}}]*')) AS word FROM documents),
k AS (SELECT doc_id, lang, word, count(*) AS k FROM t WHERE (lang, word) IN (SELECT (lang, word) FROM c) GROUP BY ALL),
s AS (SELECT doc_id, decade, CAST(sum(k) AS BIGINT) AS words, sum(k * ln((coalesce(c, 0) + 1) / (n + v))) AS log_prob
      FROM k JOIN d USING (lang) LEFT JOIN c USING (lang, decade, word) GROUP BY doc_id, decade),
b AS (SELECT *, max(log_prob) OVER (PARTITION BY doc_id) AS best FROM s)
SELECT doc_id, words, decade, log_prob FROM b WHERE log_prob > best - 1e-6
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY decade) = 1"""


def _characters(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.length("text"))).first()[0] or 0


def count_texts(texts: DataFrame) -> DataFrame:
    """Yearly word and pair counts of ``texts(doc_id, lang, year, text)``: (lang, w1, w2, year, match_count, volume_count).

    A word is a letter with the letters and combining marks after it, kept as written.  Words with only spaces
    between them form a pair.  ``volume_count`` is the number of texts, told apart by ``doc_id``, that have the n-gram.
    Texts without a text, language or year are left out.
    """
    # A word keeps the spaces after it if another word follows them.
    words = F.regexp_extract_all("text", F.lit(rf"{WORD}(?: ++(?=\p{{L}}))?"), F.lit(0))
    known = texts.dropna(subset=["lang", "year", "text"])
    # Texts of one doc_id come together here, so their n-grams need not be shuffled to find repeated ones.
    known = known.repartition(_characters(known) // COUNTED_AT_ONCE + 1, "doc_id").select("doc_id", "lang", "year", words.alias("words"))
    following = F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1)))
    placed = known.select("doc_id", "lang", "year", F.inline(F.arrays_zip("words", following.alias("following"))))
    placed = placed.toDF("doc_id", "lang", "year", "word", "following")
    second = F.when(F.col("word").endswith(" "), F.rtrim("following"))
    grams = F.array(F.lit(None).cast("string"), second)
    spoken = placed.select("doc_id", "lang", "year", F.rtrim("word").alias("w1"), F.posexplode(grams).alias("place", "w2"))
    spoken = spoken.where("place = 0 or w2 is not null")
    per_text = spoken.groupBy("lang", "w1", "w2", "year", "doc_id").agg(F.count("*").alias("cnt"))
    return per_text.groupBy("lang", "w1", "w2", "year").agg(
        F.sum("cnt").alias("match_count"), F.count("*").alias("volume_count")
    )


def write_corpus(counts: DataFrame, path: str) -> None:
    """Write counts of `count_texts` as gzipped corpus lines, in folders ``lang=<language>/gram=<1 or 2>``."""
    ngram = F.concat_ws(" ", "w1", "w2")
    gram = F.when(F.col("w2").isNull(), 1).otherwise(2)
    lines = counts.select("lang", gram.alias("gram"), F.concat_ws("\t", ngram, "year", "match_count").alias("value"))
    write_lines(lines, path, ("lang", "gram"), compression="gzip")


def corpus_of_texts(texts: DataFrame, path: str) -> DataFrame:
    """Turn dated texts into corpus lines under ``path`` and return their counts."""
    counts = save_and_reload(count_texts(texts), f"{work_dir(texts.sparkSession, 'corpus_of_texts')}/counts")
    write_corpus(counts, path)
    return counts


def _sum_gains(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Number of known words of each text, and the sum of their gains in every decade; texts without any are left out."""
    said = pc.split_pattern(texts["words"].combine_chunks(), " ")
    places = pc.index_in(said.flatten(), value_set=known["word"].combine_chunks())
    owners = np.repeat(np.arange(len(said)), pc.list_value_length(said).to_numpy())[places.is_valid().to_numpy(False)]
    places = places.drop_null().to_numpy()
    words = np.bincount(owners, minlength=len(said))

    lists = known["decade"].combine_chunks()
    decades, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    gains = np.zeros((len(known), len(decades)))
    gains[np.repeat(np.arange(len(known)), pc.list_value_length(lists).to_numpy()), column] = known["gain"].combine_chunks().flatten().to_numpy()
    dated = np.flatnonzero(words)
    ends = np.cumsum(words[dated])
    sums = np.zeros((len(dated), len(decades)))
    for text, (start, end) in enumerate(zip(ends - words[dated], ends)):
        sums[text] = gains[places[start:end]].sum(axis=0)

    entries = pa.StructArray.from_arrays([pa.array(np.tile(decades, len(dated)), pa.int32()), pa.array(sums.ravel())], ["decade", "gain"])
    offsets = pa.array(np.arange(len(dated) + 1) * len(decades), pa.int32())
    return pa.table({
        "doc_id": texts["doc_id"].take(dated), "lang": texts["lang"].take(dated), "words": words[dated],
        "gains": pa.ListArray.from_arrays(offsets, entries),
    })


def date_by_words(texts: DataFrame, word_counts: DataFrame) -> DataFrame:
    """The most probable decade of ``texts(doc_id, lang, text)`` by ``word_counts(lang, decade, word, cnt)``.

    One row (doc_id, words, decade, log_prob) for every row with a word that its language's corpus knows; ``words`` counts
    them.  Each decade is a bag of words with one added to every count.  ``word_counts`` is read twice.
    """
    seen = word_counts.where("cnt > 0")
    # ln((c + 1) / size) is ln(c + 1) - ln(size), and ln(c + 1) is 0 where a decade lacks the word.
    known = seen.groupBy("lang", "word").agg(F.collect_list(F.struct("decade", F.log(F.col("cnt") + 1).alias("gain"))).alias("gains"))
    known = save_and_reload(known, f"{work_dir(texts.sparkSession, 'date_by_words')}/known")
    sizes = seen.groupBy("lang", "decade").agg(F.sum("cnt").alias("n")).join(known.groupBy("lang").agg(F.count("*").alias("v")), "lang")
    decades = sizes.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.struct("decade", F.log(F.col("n") + F.col("v")).alias("size")))).alias("decades")
    )
    decades = save_and_reload(decades, f"{work_dir(texts.sparkSession, 'date_by_words')}/decades")

    codes = F.create_map(*(F.lit(code) for pair in TEXT_LANGUAGES.items() for code in pair))
    own = texts.select("doc_id", codes[F.col("lang")].alias("lang"), "text").where("lang is not null and text is not null")
    size = _characters(own)
    parts = max(size // DATED_AT_ONCE, min(size // 4_000_000, 23)) + 1
    said = own.select(
        "lang", (F.monotonically_increasing_id() % parts).alias("part"), "doc_id",
        F.array_join(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), " ").alias("words"),
    )
    # The corpus words come to the texts: far fewer than the words of all texts with their decades.
    lists = known.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"), "word", "gains.decade", "gains.gain")
    schema = f"doc_id {said.schema['doc_id'].dataType.simpleString()}, lang string, words long, gains array<struct<decade: int, gain: double>>"
    summed = said.groupBy("lang", "part").cogroup(lists.groupBy("lang", "part")).applyInArrow(_sum_gains, schema)
    whole = summed.withColumn("gains", F.map_from_entries("gains"))

    def scored(entry):
        gain = F.coalesce(F.col("gains")[entry["decade"]], F.lit(0.0))
        return F.struct(entry["decade"].alias("decade"), (gain - F.col("words") * entry["size"]).alias("log_prob"))

    dated = whole.join(decades, "lang").select("doc_id", "words", F.transform("decades", scored).alias("scores"))
    best = dated.withColumn("best", F.array_max("scores.log_prob"))
    first = F.get(F.filter("scores", lambda score: score["log_prob"] > F.col("best") - TIED), F.lit(0))
    return best.select("doc_id", "words", first.alias("first")).select("doc_id", "words", "first.decade", "first.log_prob")


def date_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decade in which each English or Hebrew document was most probably written."""
    words = records(spark, tables_dir).where("w2 is null").groupBy("lang", "decade", F.col("w1").alias("word"))
    counts = save_and_reload(words.agg(F.sum("occurrences").alias("cnt")), f"{work_dir(spark, 'date_texts')}/counts")
    return date_by_words(spark.read.parquet(f"{tables_dir}/documents.parquet"), counts)
