"""Steps started alone from text folders, and runs that start from sequence files."""

from __future__ import annotations

import pytest
from builders import F1_LINES, corpus_lines
from pyspark.sql import functions as F

from wordbond.plans import collocations as coll
from wordbond.plans import stage_folders as sf
from wordbond.sources.text_layouts import read_report_text


def test_each_step_reads_the_folder_before_it(spark, scratch_dir):
    lines = corpus_lines(spark, F1_LINES + ["wine,\t1990\t7", '"red\t1990\t9', '"red wine,\t1990\t3'])
    out = scratch_dir
    sf.count_into(lines, "eng", f"{out}/counts")
    sf.attach_first_counts(spark, f"{out}/counts", f"{out}/pairs_c1")
    sf.attach_second_counts(spark, f"{out}/pairs_c1", f"{out}/pair_stats")
    sf.score_into(spark, f"{out}/pair_stats", f"{out}/report")
    columns = ["decade", "rank", "phrase", "log_lambda"]
    got = read_report_text(spark, f"{out}/report").select(*columns).orderBy("decade", "rank").collect()
    expected = coll.find_collocations(lines, "eng", coll.COMPAT).select(*columns).orderBy("decade", "rank").collect()
    assert got == expected
    assert '"red wine,' in {r.phrase for r in got}
    # The last step alone, from the same input folder.
    sf.score_into(spark, f"{out}/pair_stats", f"{out}/again")
    again = read_report_text(spark, f"{out}/again").select(*columns).orderBy("decade", "rank").collect()
    assert again == expected


def test_reserved_word_fails_the_counting_step(spark, scratch_dir):
    with pytest.raises(Exception, match="reserved token"):
        sf.count_into(corpus_lines(spark, ["*\t1990\t7"]), "eng", f"{scratch_dir}/counts")


def test_run_from_sequence_files(spark, scratch_dir):
    values = [*F1_LINES, "red\t1995"]
    for words, folder in ((1, "1gram"), (2, "2gram")):
        texts = [v for v in values if len(v.split("\t")[0].split(" ")) == words]
        # Keys beyond 32 bits are written as LongWritable; both folders use the same ones.
        records = [(2**40 + i, text) for i, text in enumerate(texts)]
        spark.sparkContext.parallelize(records, 3).saveAsSequenceFile(f"{scratch_dir}/corpus/eng/{folder}")
    run = coll.collocations_from_sequences(spark, f"{scratch_dir}/corpus", "en", f"{scratch_dir}/run")
    expected = coll.find_collocations(corpus_lines(spark, values), "eng").select(*run.report.columns)
    assert sorted(run.report.collect()) == sorted(expected.collect())
    quarantine = spark.read.parquet(f"{scratch_dir}/run/quarantine")
    assert [(r.value, r.reason) for r in quarantine.collect()] == [("red\t1995", "fields")]


def test_repeated_records_of_sequence_files_all_count(spark, scratch_dir):
    for folder in ("1gram", "2gram"):
        records = [(2**40, "red\t1990\t2"), (2**40, "red\t1990\t2")]
        spark.sparkContext.parallelize(records, 2).saveAsSequenceFile(f"{scratch_dir}/corpus/heb/{folder}")
    run = coll.collocations_from_sequences(spark, f"{scratch_dir}/corpus", "heb", f"{scratch_dir}/run")
    assert run.counts.select(F.sum("cnt")).first()[0] == 8
