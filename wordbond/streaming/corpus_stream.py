"""Keeping counts, totals, quarantine and rankings current while corpus files keep arriving.

One Structured Streaming query reads the landing folder (Parquet files with the ``ngram_lines``
schema), drops lines already seen (``dropDuplicates`` on ``line_id``: the keys live in the
checkpointed state store, so a copy arriving in any later batch counts once and no line is ever
dropped as late) and parses the others.  Each micro-batch is then handled by ``foreachBatch``:

* ``count_deltas/batch=N``: the batch's n-gram counts per (lang, decade, w1, w2), partial-summed;
* ``count_base/batch=N`` every few batches: the summed counts up to batch ``N``, so readers add
  only the deltas written after the latest complete base instead of every delta ever written;
* ``quarantine/batch=N``: the batch's malformed lines with their reason;
* ``landing_deltas/batch=N``: records, malformed records and occurrences per language and
  landing hour;
* optionally ``served``: the English top pairs of all decades, those of the batch's decades recomputed.  Every
  batch writes a new version of this small table, so readers always see a complete ranking.

Every output of batch ``N`` goes to its own folder and is overwritten when the batch is replayed
after a restart; the state store is restored to the same version, so the replay writes the same
rows.  Readers sum the deltas, so the served totals equal a one-pass batch count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wordbond import schemas
from wordbond.functions.columns import start_of_hour
from wordbond.operators.counts import KEY, bigram_counts, count_ngrams, decade_totals, unigram_counts
from wordbond.operators.joins import assemble_pair_stats
from wordbond.operators.stopwords import drop_preset_stop_words
from wordbond.plans import collocations as coll
from wordbond.sources import corpus, fs
from wordbond.sources.tables import literal_rows
from wordbond.sources.versions import committed_versions, current_folder, replace_table

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
QUARANTINE = StructType([
    StructField("line_id", LongType()),
    StructField("lang", StringType()),
    StructField("value", StringType()),
    StructField("reason", StringType()),
])
# What the outputs of a batch need of its parsed lines.
BATCH_COLUMNS = ["line_id", "lang", "landed_at", "value", "reason", "w1", "w2", "decade", "occurrences"]


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: outputs under ``out_dir``, progress under ``checkpoint``."""

    out_dir: str
    checkpoint: str

    @property
    def count_deltas(self) -> str:
        return f"{self.out_dir}/count_deltas"

    @property
    def count_base(self) -> str:
        return f"{self.out_dir}/count_base"

    @property
    def quarantine(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def landing_deltas(self) -> str:
        return f"{self.out_dir}/landing_deltas"

    @property
    def served(self) -> str:
        return f"{self.out_dir}/served"

    @property
    def touched_counts(self) -> str:
        return f"{self.out_dir}/touched_counts"


def arriving_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of corpus lines, oldest files first."""
    reader = spark.readStream.schema(schemas.NGRAM_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Parsed lines, each ``line_id`` once across all batches.

    Lines are parsed after copies are dropped, so the shuffle that finds copies carries only the lines as they came.
    """
    return corpus.parse_ngram_lines(lines.dropDuplicates(["line_id"]))


def _batch_folders(spark: SparkSession, folder: str) -> list[int]:
    names = fs.child_names(spark, folder)
    return sorted(int(n[6:]) for n in names if n.startswith("batch=") and n[6:].isdigit())


def latest_base(spark: SparkSession, paths: StreamPaths, before: int | None = None) -> int | None:
    """The newest complete compacted base (optionally older than batch ``before``)."""
    done = [
        b for b in _batch_folders(spark, paths.count_base)
        if (before is None or b < before) and fs.exists(spark, f"{paths.count_base}/batch={b}/_SUCCESS")
    ]
    return done[-1] if done else None


def read_count_deltas(spark: SparkSession, paths: StreamPaths, upto: int | None = None) -> DataFrame:
    """Count rows whose sum is the current counts: the latest base plus the deltas after it.

    ``upto`` limits the view to batches up to that id (used while compacting batch ``upto``).
    """
    like = schemas.COUNTS
    if not fs.exists(spark, paths.count_deltas):
        return literal_rows(spark, like, [])
    deltas = spark.read.schema(StructType([*like.fields, StructField("batch", LongType())])).parquet(paths.count_deltas)
    base = latest_base(spark, paths, before=upto)
    if upto is not None:
        deltas = deltas.where(F.col("batch") <= upto)
    if base is None:
        return deltas.select(*like.fieldNames())
    # Partition pruning on the batch folders skips every delta the base already holds.
    newer = deltas.where(F.col("batch") > base).select(*like.fieldNames())
    return spark.read.schema(like).parquet(f"{paths.count_base}/batch={base}").unionByName(newer)


def compact_counts(spark: SparkSession, paths: StreamPaths, batch_id: int) -> None:
    """Write the summed counts up to ``batch_id`` as a new base (rewritten alike on replay)."""
    summed = read_count_deltas(spark, paths, upto=batch_id).groupBy(*KEY).agg(F.sum("cnt").alias("cnt"))
    summed.write.mode("overwrite").parquet(f"{paths.count_base}/batch={batch_id}")


def stream_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current n-gram counts: the sum of all batch deltas."""
    return read_count_deltas(spark, paths).groupBy(*KEY).agg(F.sum("cnt").alias("cnt"))


def stream_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Current corpus size per language and decade."""
    return decade_totals(unigram_counts(read_count_deltas(spark, paths)))


def stream_quarantine(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Malformed lines diverted so far, one row per ``line_id``."""
    if not fs.exists(spark, paths.quarantine):
        return literal_rows(spark, QUARANTINE, [])
    return spark.read.schema(QUARANTINE).parquet(paths.quarantine).select(*QUARANTINE.fieldNames())


def landing_volume(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Records, malformed records and occurrences per language and landing hour so far."""
    schema = "lang string, window_start timestamp_ntz, records bigint, malformed bigint, occurrences bigint"
    deltas = spark.read.schema(schema).parquet(paths.landing_deltas)
    return deltas.groupBy("lang", "window_start").agg(
        F.sum("records").alias("records"), F.sum("malformed").alias("malformed"), F.sum("occurrences").alias("occurrences")
    )


def served_collocations(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The served English ranking: top pairs of every decade received so far."""
    return spark.read.schema(schemas.REPORT).parquet(current_folder(spark, paths.served))


def _landing_rows(batch: DataFrame) -> DataFrame:
    hour = start_of_hour(F.col("landed_at"))
    bad = F.col("reason").isNotNull()
    return batch.groupBy("lang", hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(bad).alias("malformed"),
        F.coalesce(F.sum(F.when(~bad, F.col("occurrences"))), F.lit(0)).alias("occurrences"),
    )


def refresh_rankings(spark: SparkSession, paths: StreamPaths, decades: DataFrame, settings: coll.Settings) -> None:
    """Recompute the English ranking of the given decades from all count deltas and serve it."""
    english = read_count_deltas(spark, paths).where(F.col("lang") == "eng").join(decades, "decade", "left_semi")
    # Saved once: word counts, pair counts and totals all read it.
    counts = replace_table(english.groupBy(*KEY).agg(F.sum("cnt").alias("cnt")), paths.touched_counts)
    unigrams = unigram_counts(counts)
    stats = assemble_pair_stats(bigram_counts(counts), unigrams, decade_totals(unigrams))
    ranked = coll.report_rows(coll.rank_pairs(stats, settings))
    if committed_versions(spark, paths.served):
        ranked = ranked.unionByName(served_collocations(spark, paths).join(decades, "decade", "left_anti"))
    replace_table(ranked, paths.served)


def batch_writer(paths: StreamPaths, rankings: bool, settings: coll.Settings = coll.Settings(),
                 compact_every: int = 10):
    """The ``foreachBatch`` function: write this batch's outputs under folders named by batch id.

    Every ``compact_every`` batches the counts are also compacted into a new base.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Every output reads the batch again, so it is held with only what they use; valid lines need no text.
        text = F.when(F.col("reason").isNotNull(), F.col("value"))
        batch = batch.select(*BATCH_COLUMNS).withColumn("value", text).persist()
        try:
            kept = drop_preset_stop_words(batch.where(F.col("reason").isNull()))
            deltas = count_ngrams(kept)
            deltas.write.mode("overwrite").parquet(f"{paths.count_deltas}/batch={batch_id}")
            bad = batch.where(F.col("reason").isNotNull()).select("line_id", "lang", "value", "reason")
            bad.write.mode("overwrite").parquet(f"{paths.quarantine}/batch={batch_id}")
            _landing_rows(batch).write.mode("overwrite").parquet(f"{paths.landing_deltas}/batch={batch_id}")
            if compact_every and (batch_id + 1) % compact_every == 0:
                compact_counts(spark, paths, batch_id)
            if rankings:
                touched = kept.where(F.col("lang") == "eng").select("decade").distinct()
                refresh_rankings(spark, paths, touched, settings)
        finally:
            batch.unpersist()

    return write


def start_corpus_stream(
    spark: SparkSession,
    lines: DataFrame,
    paths: StreamPaths,
    rankings: bool = False,
    available_now: bool = True,
    compact_every: int = 10,
) -> StreamingQuery:
    """Start the job on a streaming DataFrame of corpus lines.

    ``available_now=True`` processes every file present (in as many micro-batches as the source
    allows) and stops; otherwise the query keeps running on new files.  Progress and the
    ``line_id`` state are kept in ``paths.checkpoint``, so a stopped query resumes where it left.
    """
    # The line_id state grows with the corpus: keep it in RocksDB on local disk, checkpointing only
    # each batch's changes instead of full snapshots.
    # A session that already chose RocksDB keeps its own checkpointing settings.
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", "").endswith("RocksDBStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
        spark.conf.set(CHANGELOG, "true")
    writer = (
        first_deliveries(lines)
        .writeStream.foreachBatch(batch_writer(paths, rankings, compact_every=compact_every))
        .option("checkpointLocation", paths.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_until_caught_up(spark: SparkSession, landing_dir: str, paths: StreamPaths, rankings: bool = False,
                        max_files_per_trigger: int | None = 1, compact_every: int = 10) -> None:
    """Process every file now in ``landing_dir`` and wait for the query to finish."""
    lines = arriving_lines(spark, landing_dir, max_files_per_trigger)
    query = start_corpus_stream(spark, lines, paths, rankings, compact_every=compact_every)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
