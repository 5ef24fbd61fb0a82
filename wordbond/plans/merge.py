"""Adding newly landed corpus lines to stored n-gram counts.

A count store holds numbered versions in these tables under one folder:

* ``delta/version=N``: the counts that merge ``N`` added;
* ``counts/version=N/lang=L/decade=D``: the full counts of every (lang, decade) partition that
  merge ``N`` touched;
* ``touched/version=N``: those (lang, decade) pairs;
* ``applied/version=N``: the ``line_id`` values first applied by merge ``N``;
* ``withdrawn/version=N``: the ``line_id`` values that version ``N`` took back out;
* ``report/version=N``: the ranked pairs of all decades, where a version was asked to renew them;
* ``commits/version=N``: a marker written last.

A version counts only once its marker exists, so a merge that fails part-way changes nothing.  The
current counts of a partition are those of the latest committed version that touched it: a small
owner table (one row per language and decade) is joined on the partition columns, which lets
Spark's dynamic partition pruning skip every superseded folder.  A merge therefore rewrites only
the decades its batch touches, never the whole store.

Each ``line_id`` is applied once overall: batch records whose ``line_id`` an earlier version
applied are dropped with an anti-join, and the remaining counts are added per key by a grouped
sum over the stored and new rows, which also inserts new keys.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from wordbond import schemas
from wordbond.operators.counts import KEY, count_ngrams, dedupe_records
from wordbond.operators.stopwords import drop_preset_stop_words, drop_stop_words
from wordbond.plans.collocations import Settings, pair_stats_of, rank_pairs
from wordbond.sources import corpus
from wordbond.sources.fs import child_names
from wordbond.sources.tables import literal_rows, save_and_reload
from wordbond.sources.versions import commit_version, committed_versions, version_numbers

PARTITION = ["lang", "decade"]
# Fixed, so that a store whose merges so far counted nothing can be read too.
STORED_COUNTS = StructType([*schemas.COUNTS.fields, StructField("version", IntegerType())])


def _committed(df: DataFrame, versions: list[int]) -> DataFrame:
    return df.where(F.col("version").isin(versions))


def current_counts(spark: SparkSession, store: str) -> DataFrame:
    """Counts of every partition as its latest committed version left them."""
    versions = committed_versions(spark, store)
    if not versions:
        return literal_rows(spark, schemas.COUNTS, [])
    touched = _committed(spark.read.parquet(f"{store}/touched"), versions)
    owner = touched.groupBy(*PARTITION).agg(F.max("version").alias("version"))
    counts = spark.read.schema(STORED_COUNTS).parquet(f"{store}/counts")
    # One row per language and decade: small, and it prunes the scan to the owning folders.
    current = counts.join(F.broadcast(owner), ["version", *PARTITION], "left_semi")
    return current.select(*schemas.COUNTS.fieldNames())


def applied_ids(spark: SparkSession, store: str) -> DataFrame:
    """Every ``line_id`` that counts now: applied by a committed version and not withdrawn since."""
    versions = committed_versions(spark, store)
    if not versions:
        return spark.range(0).select(F.col("id").alias("line_id"))
    applied = _committed(spark.read.parquet(f"{store}/applied"), versions)
    if not set(version_numbers(spark, f"{store}/withdrawn")) & set(versions):
        return applied.select("line_id")
    withdrawn = _committed(spark.read.parquet(f"{store}/withdrawn"), versions)
    events = applied.select("line_id", "version", F.lit(True).alias("counts")).unionByName(
        withdrawn.select("line_id", "version", F.lit(False).alias("counts")))
    last = events.groupBy("line_id").agg(F.max_by("counts", "version").alias("counts"))
    return last.where("counts").select("line_id")


def current_report(spark: SparkSession, store: str) -> DataFrame | None:
    """Ranked pairs of every language and decade; None if the latest committed version was not asked for a report."""
    version = max(committed_versions(spark, store), default=0)
    return _report(spark, store, version) if version in version_numbers(spark, f"{store}/report") else None


def _report(spark: SparkSession, store: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{store}/report/version={version}")


def _next_version(spark: SparkSession, store: str) -> int:
    """A number that no table has yet: what a failed attempt left behind must never be committed by a later one."""
    used = (number for table in child_names(spark, store) for number in version_numbers(spark, f"{store}/{table}"))
    return max(used, default=0) + 1


def _write_counts(store: str, version: int, counts: DataFrame, touched: DataFrame, settings: Settings | None) -> None:
    """Write the full counts of the touched partitions and, with ``settings``, the report that follows from them."""
    spark = counts.sparkSession
    # Range-partitioning on (lang, decade, w1) gives each writer a contiguous slice, so a
    # partition folder gets a few large files and a big decade is still split across tasks.
    (
        counts.repartitionByRange("lang", "decade", "w1")
        .write.mode("errorifexists")
        .partitionBy(*PARTITION)
        .parquet(f"{store}/counts/version={version}")
    )
    touched.write.mode("errorifexists").parquet(f"{store}/touched/version={version}")
    if settings is None:
        return
    # Decades that changed since the last report are ranked again too.
    versions = committed_versions(spark, store)
    last = max(set(versions) & set(version_numbers(spark, f"{store}/report")), default=0)
    since = [number for number in versions if number > last]
    written = spark.read.schema(schemas.COUNTS).parquet(f"{store}/counts/version={version}")
    renewed = touched
    if since:
        missed = _committed(spark.read.parquet(f"{store}/touched"), since).select(*PARTITION).distinct()
        missed = missed.join(touched, PARTITION, "left_anti")
        written = written.unionByName(current_counts(spark, store).join(F.broadcast(missed), PARTITION, "left_semi"))
        renewed = touched.unionByName(missed)
    report = rank_pairs(pair_stats_of(written), settings)
    if last:
        report = report.unionByName(_report(spark, store, last).join(renewed, PARTITION, "left_anti"))
    report.write.mode("errorifexists").parquet(f"{store}/report/version={version}")


def merge_lines(store: str, batch_lines: DataFrame, stop_words: Collection[str] | None = None,
                report: Settings | None = None) -> DataFrame:
    """Add the counts of ``batch_lines`` to the store and commit a new version; returns the counts.

    ``stop_words=None`` applies each record's language preset.  With ``report``, the ranked pairs of the touched
    decades are renewed in the same version, as are those of decades that merges without a report changed before.
    """
    spark = batch_lines.sparkSession
    version = _next_version(spark, store)
    applied = applied_ids(spark, store)
    parsed = corpus.valid_records(corpus.parse_ngram_lines(batch_lines))
    kept = drop_preset_stop_words(parsed) if stop_words is None else drop_stop_words(parsed, stop_words)
    fresh = dedupe_records(kept).join(applied, "line_id", "left_anti")
    # Malformed and stop-listed lines are applied too, so a redelivery never reprocesses them.
    batch_ids = batch_lines.select("line_id").distinct().join(applied, "line_id", "left_anti")
    # Saved once: the touched decades and the merged counts both read it.
    delta = save_and_reload(count_ngrams(fresh), f"{store}/delta/version={version}")
    touched = delta.select(*PARTITION).distinct()
    stored = current_counts(spark, store).join(F.broadcast(touched), PARTITION, "left_semi")
    # A union and a grouped sum, not a join: one-word keys have a NULL w2, which an equi-join
    # never matches but grouping keeps together; the sum is also partial per task, so a hot key
    # does not gather in one task.
    merged = stored.unionByName(delta).groupBy(*KEY).agg(F.sum("cnt").alias("cnt"))
    _write_counts(store, version, merged, touched, report)
    batch_ids.write.mode("errorifexists").parquet(f"{store}/applied/version={version}")
    commit_version(spark, store, version)
    return current_counts(spark, store)


def withdraw_lines(store: str, delivery: DataFrame, all_lines: DataFrame, report: Settings = Settings()) -> DataFrame:
    """Take the lines of a faulty delivery back out of the store and commit a new version; returns the counts.

    The delivery's counts are subtracted from the stored ones.  A key goes only with its last record, and where nothing is
    left of its count, only a record with count 0 can still hold it: those are looked up in ``all_lines``.  The store must
    have been filled with the language presets.  Lines that are not in the store are ignored, and a withdrawn line can be
    merged again later.
    """
    spark = delivery.sparkSession
    version = _next_version(spark, store)
    applied = applied_ids(spark, store)
    gone = delivery.select("line_id").distinct().join(applied, "line_id", "left_semi")
    gone = save_and_reload(gone, f"{store}/withdrawn/version={version}")

    def kept(lines: DataFrame) -> DataFrame:
        return drop_preset_stop_words(corpus.valid_records(corpus.parse_ngram_lines(lines)))

    lost = count_ngrams(dedupe_records(kept(delivery)).join(gone, "line_id", "left_semi"))
    lost = save_and_reload(lost, f"{store}/losing/version={version}")
    touched = lost.select(*PARTITION).distinct()
    # A count of 0 is written with a leading 0, which spares parsing the other lines.
    zeros = kept(all_lines.where(F.col("value").contains("\t0"))).where("occurrences = 0")
    zeros = zeros.join(applied, "line_id", "left_semi").join(gone, "line_id", "left_anti")
    left = (
        current_counts(spark, store).select(*KEY, "cnt", F.lit(False).alias("held"))
        .unionByName(lost.select(*KEY, (-F.col("cnt")).alias("cnt"), F.lit(False).alias("held")))
        .unionByName(zeros.select(*KEY, F.lit(0).cast("long").alias("cnt"), F.lit(True).alias("held")))
        .join(F.broadcast(touched), PARTITION, "left_semi")
        .groupBy(*KEY)
        .agg(F.sum("cnt").alias("cnt"), F.max("held").alias("held"))
        .where("cnt > 0 or held")
        .drop("held")
    )
    _write_counts(store, version, left, touched, report)
    commit_version(spark, store, version)
    return current_counts(spark, store)
