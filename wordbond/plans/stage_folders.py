"""The four steps of a run as separate jobs, each started with an input and an output folder of text lines.

Every job reads only what its predecessor wrote, so a run can be started, repeated or handed over at any step.  A
folder holds one run, and every line in it counts, repeated ones too.  Lines that do not parse in their layout are
skipped; a word that the layout cannot hold fails the job that would write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.operators.counts import count_stage_rows, decade_totals, unigram_counts
from wordbond.plans import collocations as coll
from wordbond.plans import resume
from wordbond.plans.corpus_jobs import lines
from wordbond.session import work_dir
from wordbond.sources import stages
from wordbond.sources.tables import save_and_reload
from wordbond.sources.text_layouts import counts_lines, read_report_text, write_lines, write_report_lines


def _lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of a folder in the shape of saved stage lines of one run."""
    text = spark.read.option("lineSep", "\n").text(folder)
    return text.select(F.monotonically_increasing_id().alias("line_id"), F.lit(0).cast("bigint").alias("run_id"), "value")


def count_into(corpus_lines: DataFrame, lang: str, out: str) -> None:
    """Count one language's corpus lines and write counts and totals as text."""
    kept = coll.counts_of(coll.kept_records(corpus_lines, lang))
    counts = save_and_reload(kept, f"{work_dir(corpus_lines.sparkSession, 'count_into')}/counts")
    write_lines(counts_lines(count_stage_rows(counts, decade_totals(unigram_counts(counts)))), out)


def attach_first_counts(spark: SparkSession, source: str, out: str) -> None:
    """Read counts and write pairs with the count of their first word."""
    counts = save_and_reload(stages.sum_counts(_lines_of(spark, source)), f"{work_dir(spark, 'first_counts')}/counts")
    write_lines(resume.first_count_lines(counts).select("value"), out)


def attach_second_counts(spark: SparkSession, source: str, out: str) -> None:
    """Read pairs with first counts and write complete pair statistics."""
    write_lines(resume.second_count_lines(stages.parse_pairs_c1(_lines_of(spark, source))).select("value"), out)


def score_into(spark: SparkSession, source: str, out: str) -> None:
    """Read pair statistics and write the legacy report, one folder per decade in rank order."""
    ranked = resume.score_lines(stages.parse_pair_stats(_lines_of(spark, source)).drop("line_id"))
    write_report_lines(ranked, out, ["decade"])


def stage_folder_chain(spark: SparkSession, tables_dir: str, lang: str = "heb") -> DataFrame:
    """Run the four jobs one after the other and read the report back."""
    out = work_dir(spark, "stage_folder_chain")
    count_into(lines(spark, tables_dir), lang, f"{out}/counts")
    attach_first_counts(spark, f"{out}/counts", f"{out}/pairs_c1")
    attach_second_counts(spark, f"{out}/pairs_c1", f"{out}/pair_stats")
    score_into(spark, f"{out}/pair_stats", f"{out}/report")
    return read_report_text(spark, f"{out}/report").select("decade", "rank", "phrase", "log_lambda")
