"""Jobs over the raw corpus: loading, quarantine, profiles and counts.

Every job takes a session and the folder that holds the input tables (``ngram_lines.parquet``,
``stop_terms.parquet``...) and returns a DataFrame.  Jobs that save intermediate results do so
under a fresh folder in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordbond.operators import counts as C
from wordbond.operators.joins import assemble_pair_stats, attach_first_count, attach_second_count
from wordbond.operators.ranking import top_per_group
from wordbond.operators.stopwords import drop_preset_stop_words, drop_stop_words, preset, stop_words_from_table
from wordbond.session import work_dir
from wordbond.sources import corpus
from wordbond.sources.tables import save_and_reload
from wordbond.sources.versions import replace_table


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corpus.read_table(spark, tables_dir, "ngram_lines")


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records of every language, one per ``line_id``."""
    return corpus.load_ngram_records(lines(spark, tables_dir))


def kept_records(spark: SparkSession, tables_dir: str, lang: str | None = None) -> DataFrame:
    """Valid records after their language's preset stop filter, one per ``line_id``; of one language if named."""
    raw = lines(spark, tables_dir)
    raw = raw if lang is None else corpus.select_corpus(raw, lang)
    parsed = corpus.valid_records(corpus.parse_ngram_lines(raw))
    return C.dedupe_records(drop_preset_stop_words(parsed))


def counts(spark: SparkSession, tables_dir: str, lang: str | None = None) -> DataFrame:
    """N-gram counts of both languages or one (lazy)."""
    return C.count_ngrams(kept_records(spark, tables_dir, lang))


def saved_counts(spark: SparkSession, tables_dir: str, lang: str | None = None) -> DataFrame:
    """N-gram counts saved once under the checkpoint folder and read back.

    The word counts, pair counts and decade totals all read this copy, so the corpus is scanned
    and shuffled once however many branches follow.
    """
    return save_and_reload(counts(spark, tables_dir, lang), f"{work_dir(spark, 'counts')}/counts")


# ---- loading and quarantine -------------------------------------------------------------------

def load_ngram_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed n-gram records with year, decade and count; malformed lines left out.

    Their number is reported with the query's observed metrics, as ``malformed`` of ``ngram_lines``.
    """
    parsed = corpus.parse_ngram_lines(lines(spark, tables_dir))
    observed = parsed.observe("ngram_lines", F.count_if(F.col("reason").isNotNull()).alias("malformed"))
    return corpus.valid_records(observed).select(*corpus.RECORD_COLUMNS).distinct()


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines that are not valid records, each with the first failing check, saved as a quarantine table."""
    bad = corpus.malformed_lines(lines(spark, tables_dir))
    return save_and_reload(bad, f"{work_dir(spark, 'malformed_lines')}/quarantine")


def select_corpus(spark: SparkSession, tables_dir: str, lang: str = "heb") -> DataFrame:
    """One language's corpus lines, unparsed and with copies kept."""
    return corpus.select_corpus(lines(spark, tables_dir), lang)


def union_corpora(spark: SparkSession, tables_dir: str, lang: str = "eng") -> DataFrame:
    """The one-word and two-word folders of a language read as one input."""
    language = corpus.select_corpus(lines(spark, tables_dir), lang)
    return corpus.union_corpora(language.where(F.col("gram") == 1), language.where(F.col("gram") == 2))


def decade_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records and occurrences per language, decade and year."""
    parsed = corpus.valid_records(corpus.parse_ngram_lines(lines(spark, tables_dir)))
    one_each = parsed.select("line_id", "lang", "decade", "year", "occurrences").distinct()
    return C.decade_buckets(one_each).select("lang", "decade", "year", "records", "occurrences")


def replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines delivered more than once under the same ``line_id``, with the number of copies."""
    return (
        lines(spark, tables_dir)
        .groupBy("line_id", "lang")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("landed_at").alias("first_landed_at"),
        )
        .where(F.col("copies") > 1)
    )


def corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and folder: rows, distinct records, malformed and valid records, years, occurrences."""
    parsed = corpus.parse_ngram_lines(lines(spark, tables_dir))
    # One row per line_id first (copies are identical, merged by a hash aggregate), then a
    # small per-folder rollup.
    keys = ["line_id", "lang", "gram", "reason", "w2", "year", "occurrences"]
    per_line = parsed.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    valid = F.col("reason").isNull()
    return per_line.groupBy("lang", "gram").agg(
        F.sum("copies").alias("rows_read"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(~valid).alias("malformed"),
        F.count_if(valid & F.col("w2").isNull()).alias("one_word"),
        F.count_if(valid & F.col("w2").isNotNull()).alias("two_word"),
        F.min(F.when(valid, F.col("year"))).alias("min_year"),
        F.max(F.when(valid, F.col("year"))).alias("max_year"),
        F.sum(F.when(valid, F.col("occurrences"))).alias("occurrences"),
    )


def late_records(spark: SparkSession, tables_dir: str, allowance_seconds: int = 3600) -> DataFrame:
    """Records that landed more than ``allowance_seconds`` before a record stored ahead of them.

    ``ahead`` is a running maximum of ``landed_at`` over smaller ``line_id`` values.  It is
    computed in two distributed passes instead of one global window: each range partition of
    ``line_id`` takes its local running maximum, the per-partition maxima (one row per partition)
    give each partition its carried-in maximum, and a join adds it back.
    """
    one_each = lines(spark, tables_dir).select("line_id", "lang", "landed_at").distinct()
    ranged = one_each.repartitionByRange("line_id").withColumn("_part", F.spark_partition_id())
    # Saved once: planned anew for each use, the ranges could be cut or numbered differently.
    ranged = save_and_reload(ranged, f"{work_dir(spark, 'late_records')}/ranged")
    local = Window.partitionBy("_part").orderBy("line_id").rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local_ahead", F.max("landed_at").over(local))
    part_max = ranged.groupBy("_part").agg(F.max("landed_at").alias("_pmax"))
    carry_w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.withColumn("_carry", F.max("_pmax").over(carry_w)).select("_part", "_carry")
    ahead = F.greatest(F.col("_local_ahead"), F.col("_carry"))
    lag = F.timestamp_diff("MICROSECOND", F.col("landed_at"), ahead)
    return (
        with_local.join(F.broadcast(carried), "_part", "left")
        .withColumn("_lag_us", lag)
        .where(F.col("_lag_us") > allowance_seconds * 1_000_000)
        .select("line_id", "lang", "landed_at", F.floor(F.col("_lag_us") / 1_000_000).cast("bigint").alias("lag_seconds"))
    )


# ---- stop words -------------------------------------------------------------------------------

def _records_of(spark: SparkSession, tables_dir: str, lang: str) -> DataFrame:
    return corpus.load_ngram_records(corpus.select_corpus(lines(spark, tables_dir), lang))


def stop_words_eng(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English records without words of the English preset."""
    return drop_stop_words(_records_of(spark, tables_dir, "eng"), preset("eng"))


def stop_words_heb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hebrew records without entries of the Hebrew preset."""
    return drop_stop_words(_records_of(spark, tables_dir, "heb"), preset("heb"))


def stop_words_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English records without words of the stop list kept in ``stop_terms``."""
    listed = stop_words_from_table(corpus.read_table(spark, tables_dir, "stop_terms"), "eng")
    return drop_stop_words(_records_of(spark, tables_dir, "eng"), listed)


def reserved_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records using the token '*', which the text stage layouts reserve for totals."""
    parsed = corpus.valid_records(corpus.parse_ngram_lines(lines(spark, tables_dir)))
    kept = drop_preset_stop_words(parsed).where((F.col("w1") == "*") | (F.col("w2") == "*"))
    return kept.select("line_id", "lang", "ngram", "decade").distinct()


# ---- counts -----------------------------------------------------------------------------------

def ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every kept n-gram per language and decade, saved once."""
    return saved_counts(spark, tables_dir)


def unigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per language and decade from kept one-word records."""
    return C.unigram_counts(counts(spark, tables_dir))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts per language and decade from kept two-word records."""
    return C.bigram_counts(counts(spark, tables_dir))


def decade_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus size ``n`` per language and decade."""
    return C.decade_totals(C.unigram_counts(counts(spark, tables_dir)))


def join_first_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with the count of their first word."""
    saved = saved_counts(spark, tables_dir)
    joined = attach_first_count(C.bigram_counts(saved), C.unigram_counts(saved))
    return joined.select("lang", "decade", "w1", "w2", "c12", "c1")


def join_second_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs with the counts of both words."""
    saved = saved_counts(spark, tables_dir)
    unigrams = C.unigram_counts(saved)
    joined = attach_second_count(attach_first_count(C.bigram_counts(saved), unigrams), unigrams)
    return joined.select("lang", "decade", "w1", "w2", "c12", "c1", "c2")


def pair_stats_from(saved: DataFrame) -> DataFrame:
    unigrams = C.unigram_counts(saved)
    return assemble_pair_stats(C.bigram_counts(saved), unigrams, C.decade_totals(unigrams))


def pair_stats(spark: SparkSession, tables_dir: str, lang: str | None = None) -> DataFrame:
    """Per pair and decade the four counts the score needs."""
    return pair_stats_from(saved_counts(spark, tables_dir, lang))


def count_stage_rows(spark: SparkSession, tables_dir: str, lang: str) -> DataFrame:
    """N-gram rows of one language and one total row per decade."""
    saved = saved_counts(spark, tables_dir, lang)
    return C.count_stage_rows(saved, C.decade_totals(C.unigram_counts(saved)))


def count_stage(spark: SparkSession, tables_dir: str, lang: str = "eng", out_path: str | None = None) -> DataFrame:
    """The counting stage of one language, saved as a decade-partitioned table and read back.

    Counting again into the same ``out_path`` replaces the earlier result once the new one is complete.
    """
    path = out_path or f"{work_dir(spark, 'count_stage')}/counts"
    return replace_table(count_stage_rows(spark, tables_dir, lang), path, ["decade"])


def decade_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words, distinct pairs, corpus size and pair occurrences per language and decade."""
    saved = saved_counts(spark, tables_dir)
    unigrams = C.unigram_counts(saved)
    return C.decade_vocabulary(unigrams, C.bigram_counts(saved), C.decade_totals(unigrams))


def top_words_per_decade(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent kept words of each language and decade."""
    unigrams = C.unigram_counts(counts(spark, tables_dir))
    ranked = top_per_group(unigrams, ["lang", "decade"], [F.col("cnt").desc(), F.col("word").asc()], k)
    return ranked.select("lang", "decade", F.col("rank").cast("int").alias("rank"), "word", "cnt")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct kept words and pairs per language and decade.

    The sketches merge map-side, so each task ships one small sketch per (lang, decade).
    """
    # Copies of a line cannot change a distinct count, so they need no merging here.
    kept = drop_preset_stop_words(corpus.valid_records(corpus.parse_ngram_lines(lines(spark, tables_dir))))
    pair_key = F.when(F.col("w2").isNotNull(), F.concat_ws("\u0000", "w1", "w2"))
    word_key = F.when(F.col("w2").isNull(), F.col("w1"))
    return kept.groupBy("lang", "decade").agg(
        F.approx_count_distinct(word_key, rsd).cast("double").alias("words_est"),
        F.approx_count_distinct(pair_key, rsd).cast("double").alias("pairs_est"),
    )


# ---- incremental maintenance --------------------------------------------------------------------

MERGE_CUTOFF = "2026-02-09 00:00:00"


def merge_new_lines(spark: SparkSession, tables_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Store the counts of lines landed before ``cutoff``, then merge the lines landed from it on.

    The second merge sees line ids already applied by the first (redeliveries) and skips them, so
    the merged counts equal a one-pass count of the whole corpus.
    """
    from wordbond.plans.merge import merge_lines

    store = f"{work_dir(spark, 'merge_new_lines')}/store"
    all_lines = lines(spark, tables_dir)
    at = F.to_timestamp_ntz(F.lit(cutoff))
    merge_lines(store, all_lines.where(F.col("landed_at") < at))
    return merge_lines(store, all_lines.where(F.col("landed_at") >= at))


# The delivery that turned out to be faulty: first and last landing time, the last one excluded.
FAULTY_DELIVERY = ("2026-02-02 00:10:00", "2026-02-02 00:20:00")


def withdraw_delivery(spark: SparkSession, tables_dir: str, landed: tuple[str, str] = FAULTY_DELIVERY) -> DataFrame:
    """Store the counts and reports of the whole corpus, then take one delivery back out; returns the counts left."""
    from wordbond.plans.collocations import Settings
    from wordbond.plans.merge import merge_lines, withdraw_lines

    store = f"{work_dir(spark, 'withdraw_delivery')}/store"
    all_lines = lines(spark, tables_dir)
    first, end = (F.to_timestamp_ntz(F.lit(t)) for t in landed)
    merge_lines(store, all_lines, report=Settings())
    return withdraw_lines(store, all_lines.where((F.col("landed_at") >= first) & (F.col("landed_at") < end)), all_lines)


def legacy_marker_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair counts as the legacy marker-row runs assigned them, flagged where they were borrowed."""
    from wordbond.operators.legacy import legacy_marker_counts as legacy

    return legacy(saved_counts(spark, tables_dir))
