"""Jobs that score, rank and report word pairs, from the corpus to saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.functions import llr
from wordbond.functions.columns import computed_once
from wordbond.functions.llr import score_kind
from wordbond.operators.ranking import order_report
from wordbond.operators.scoring import drop_undefined_scores, label_pairs, score_pairs
from wordbond.operators.stopwords import stop_words_from_table
from wordbond.plans import collocations as coll
from wordbond.plans.corpus_jobs import lines, pair_stats
from wordbond.session import work_dir
from wordbond.sources import corpus
from wordbond.sources.tables import save_and_reload
from wordbond.sources.text_layouts import read_report_text, write_report_text

SCORED_COLUMNS = ["lang", "decade", "w1", "w2", "c1", "c2", "c12", "n", "log_lambda", "g2"]


def llr_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair scored with the stable log-likelihood ratio (NULL when undefined)."""
    return score_pairs(pair_stats(spark, tables_dir), "stable").select(*SCORED_COLUMNS)


def llr_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair scored with the legacy (direct) arithmetic, labelled finite, nan, -inf or undefined."""
    return score_pairs(pair_stats(spark, tables_dir), "direct", with_kind=True).select(*SCORED_COLUMNS, "kind")


def defined_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose direct-arithmetic score is a number; -Infinity stays."""
    return drop_undefined_scores(llr_direct(spark, tables_dir))


def labelled_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stable-scored pairs with a defined score and their phrase ``w1 w2``."""
    return label_pairs(drop_undefined_scores(llr_stable(spark, tables_dir)))


def _ranked(spark: SparkSession, tables_dir: str, settings: coll.Settings) -> DataFrame:
    return coll.rank_pairs(pair_stats(spark, tables_dir), settings)


def top_by_g2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 strongest pairs of each language and decade, by stable G^2."""
    return _ranked(spark, tables_dir, coll.Settings()).select(*coll.RANKED_COLUMNS)


def top_by_log_lambda(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy 100 pairs per decade: largest direct log_lambda (closest to independence)."""
    return _ranked(spark, tables_dir, coll.COMPAT).select(*coll.RANKED_COLUMNS, "kind")


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English top pairs delivered decade by decade, in rank order within each decade."""
    ranked = coll.rank_pairs(pair_stats(spark, tables_dir, "eng")).select(*coll.RANKED_COLUMNS)
    return order_report(ranked, ["decade"])


def direct_vs_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and decade, how many pairs the direct arithmetic loses or distorts."""
    stats = pair_stats(spark, tables_dir)
    c = [F.col(x) for x in ("c1", "c2", "c12", "n")]
    direct = llr.log_lambda_direct(*c)
    stable = llr.log_lambda_stable(*c)
    both = computed_once(stats, _d=direct, _s=stable).withColumn("_kind", score_kind(F.col("_d")))
    finite = F.col("_kind") == "finite"
    # An independent pair's true score is 0, which leaves nothing to measure a difference by.
    apart = (F.col("_s") != 0) & (F.abs(F.col("_d") - F.col("_s")) > 1e-6 * F.abs(F.col("_s")))
    differs = finite & F.coalesce(apart, F.lit(False))
    return both.groupBy("lang", "decade").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("_kind") == "undefined").alias("undefined"),
        F.count_if(F.col("_kind") == "nan").alias("nan"),
        F.count_if(F.col("_kind") == "-inf").alias("neg_inf"),
        F.count_if(finite).alias("finite"),
        F.count_if(differs).alias("differ"),
    )


def rank_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language and decade: sizes of both top lists and how many pairs they share."""
    stats = save_and_reload(pair_stats(spark, tables_dir), f"{work_dir(spark, 'rank_agreement')}/pair_stats")
    strongest = coll.rank_pairs(stats, coll.Settings()).select("lang", "decade", "w1", "w2")
    closest = coll.rank_pairs(stats, coll.COMPAT).select("lang", "decade", "w1", "w2")
    keys = ["lang", "decade", "w1", "w2"]
    marked = (
        strongest.withColumn("_g", F.lit(1))
        .join(closest.withColumn("_l", F.lit(1)), keys, "full_outer")
    )
    return marked.groupBy("lang", "decade").agg(
        F.count("_g").alias("g2_rows"),
        F.count("_l").alias("ll_rows"),
        F.count_if(F.col("_g").isNotNull() & F.col("_l").isNotNull()).alias("shared"),
    )


def approx_g2_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of the stable G^2 per language and decade.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so no
    decade is ever gathered whole; relative rank error is about ``1 / accuracy``.
    """
    scored = drop_undefined_scores(llr_stable(spark, tables_dir))
    qs = [0.5, 0.9, 0.99]
    per_group = scored.groupBy("lang", "decade").agg(
        F.percentile_approx("g2", qs, accuracy).alias("_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_values").alias("g2"))
    return per_group.select("lang", "decade", F.inline(pairs)).select("lang", "decade", "q", "g2")


# ---- end-to-end collocation runs ----------------------------------------------------------------

def _run(spark: SparkSession, tables_dir: str, lang: str, settings: coll.Settings,
         stop_words=None, name: str = "collocations") -> coll.RunOutputs:
    return coll.run_collocations(lines(spark, tables_dir), lang, work_dir(spark, name), settings, stop_words)


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 strongest English pairs of every decade, saved as a report per decade."""
    return _run(spark, tables_dir, "eng", coll.Settings()).report


def collocations_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy English result: direct arithmetic, 100 pairs per decade by log_lambda.

    Also writes the legacy text report (``decade TAB phrase : score``).
    """
    out = _run(spark, tables_dir, "eng", coll.COMPAT, name="collocations_compat")
    write_report_text(out.report, f"{out.out_dir}/report_text", "log_lambda")
    return out.report


def collocations_heb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 strongest Hebrew pairs of every decade."""
    return _run(spark, tables_dir, "heb", coll.Settings(), name="collocations_heb").report


def collocations_heb_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy Hebrew result: direct arithmetic and ranking by log_lambda."""
    return _run(spark, tables_dir, "heb", coll.COMPAT, name="collocations_heb_compat").report


def collocations_custom_stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English top pairs with the stop list kept in the ``stop_terms`` table."""
    listed = stop_words_from_table(corpus.read_table(spark, tables_dir, "stop_terms"), "eng")
    return _run(spark, tables_dir, "eng", coll.Settings(), listed, name="collocations_custom_stops").report


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The English report written as text lines ``decade TAB phrase : g2``, read back."""
    out = _run(spark, tables_dir, "eng", coll.Settings(), name="write_report")
    path = f"{out.out_dir}/report_text"
    write_report_text(out.report, path, "g2")
    return read_report_text(spark, path).select("decade", "rank", "value")


def replace_decade(run: coll.RunOutputs, all_lines: DataFrame, lang: str, decade: int) -> DataFrame:
    """Recompute one decade of a run's saved report and overwrite only that decade's folder; returns its rows.

    Only records of the decade are counted.  Other decades' files are left untouched.
    """
    records = coll.kept_records(all_lines, lang).where(F.col("decade") == decade)
    counts = save_and_reload(coll.counts_of(records), f"{work_dir(all_lines.sparkSession, 'replace_decade')}/counts")
    renewed = coll.report_rows(coll.rank_pairs(coll.pair_stats_of(counts)))
    (
        order_report(renewed, ["decade"])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("decade")
        .parquet(f"{run.out_dir}/report")
    )
    served = all_lines.sparkSession.read.schema(renewed.schema).parquet(f"{run.out_dir}/report")
    return served.where(F.col("decade") == decade).select(*renewed.columns)


def replace_decade_report(spark: SparkSession, tables_dir: str, decade: int = 1990) -> DataFrame:
    """Save the English report of all decades, then recompute one of them and replace only its part."""
    run = _run(spark, tables_dir, "eng", coll.Settings(), name="replace_decade_report")
    return replace_decade(run, lines(spark, tables_dir), "eng", decade)


def new_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English top pairs of each decade that were not in the previous decade's top list."""
    report = collocations(spark, tables_dir)
    previous = report.select((F.col("decade") + 10).alias("decade"), "w1", "w2")
    return report.join(previous, ["decade", "w1", "w2"], "left_anti").select("decade", "rank", "w1", "w2", "g2")


def pair_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decade's stable score of each English pair that ever reached a top list."""
    run = _run(spark, tables_dir, "eng", coll.Settings(), name="pair_trends")
    top = run.report.select("decade", "w1", "w2")
    scored = score_pairs(run.pair_stats, "stable")
    pairs = top.select("w1", "w2").distinct()
    traced = scored.join(pairs, ["w1", "w2"], "left_semi")
    flagged = traced.join(top.withColumn("in_top", F.lit(True)), ["decade", "w1", "w2"], "left")
    return flagged.select(
        "w1", "w2", "decade", "c12", "g2", F.coalesce("in_top", F.lit(False)).alias("in_top")
    )

