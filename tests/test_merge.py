"""The count store: merges add counts once per line, and uncommitted versions are invisible."""

from __future__ import annotations

import pytest
from builders import F1_LINES, corpus_lines
from pyspark.sql import functions as F

from wordbond.plans import collocations as coll
from wordbond.plans import merge
from wordbond.plans.merge import current_counts, current_report, merge_lines, withdraw_lines


def _as_dict(df):
    return {(r.lang, r.decade, r.w1, r.w2): r.cnt for r in df.collect()}


def test_merges_equal_one_pass_and_skip_redeliveries(spark, scratch_dir):
    lines = corpus_lines(spark, F1_LINES + ["red\t1995\tx", "big\t1980\t3000000000"])
    store = f"{scratch_dir}/store"
    first = lines.where(F.col("line_id") < 8)
    later = lines.where(F.col("line_id") >= 5)  # lines 5-7 arrive again
    merge_lines(store, first)
    merged = _as_dict(merge_lines(store, later))
    expected = _as_dict(coll.counts_of(coll.kept_records(lines, "eng")).withColumn("lang", F.lit("eng")))
    assert merged == expected
    again = _as_dict(merge_lines(store, lines))
    assert again == expected


def test_uncommitted_version_is_ignored(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    merge_lines(store, corpus_lines(spark, F1_LINES))
    before = _as_dict(current_counts(spark, store))
    # A merge that stopped after writing its counts but before its commit marker.
    broken = spark.range(1).select(F.lit("red").alias("w1"), F.lit(None).cast("string").alias("w2"),
                                   F.lit(10**12).alias("cnt"), F.lit("eng").alias("lang"), F.lit(1990).alias("decade"))
    broken.write.partitionBy("lang", "decade").parquet(f"{store}/counts/version=7")
    broken.select("lang", "decade").write.parquet(f"{store}/touched/version=7")
    assert _as_dict(current_counts(spark, store)) == before
    merged = _as_dict(merge_lines(store, corpus_lines(spark, ["wine\t1995\t5"], start_id=100)))
    assert merged[("eng", 1990, "wine", None)] == before[("eng", 1990, "wine", None)] + 5
    assert merged[("eng", 1990, "red", None)] == before[("eng", 1990, "red", None)]


def test_withdrawn_lines_leave_counts_and_reports(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    good = corpus_lines(spark, F1_LINES + ["zero\t1990\t0"])
    # A made-up faulty delivery: one new key, one repeated text, one more record of the key with count 0.
    bad = corpus_lines(spark, ["fig\t1990\t3", "red\t1990\t10\t7\t3", "zero\t1990\t8", "red fig\t1990\t2"], start_id=100)
    both = good.unionByName(bad)
    merge_lines(store, good, report=coll.Settings())
    before, report = _as_dict(current_counts(spark, store)), sorted(current_report(spark, store).collect())
    full = _as_dict(merge_lines(store, bad, report=coll.Settings()))
    assert full != before and before[("eng", 1990, "zero", None)] == 0
    for _ in range(2):  # the second withdrawal finds nothing left to take out
        assert _as_dict(withdraw_lines(store, bad, both)) == before
        assert sorted(current_report(spark, store).collect()) == report
    assert _as_dict(merge_lines(store, bad, report=coll.Settings())) == full


def test_withdrawal_needs_only_the_records_with_count_0_again(spark, scratch_dir):
    store = f"{scratch_dir}/store"
    good = corpus_lines(spark, F1_LINES + ["zero\t1990\t0", "nil pair\t1990\t000\t1"])
    # A made-up faulty delivery: it adds to one key with count 0, repeats another, and brings a third.
    bad = corpus_lines(spark, ["zero\t1990\t8", "nil pair\t1990\t0", "none\t1990\t0"], start_id=100)
    merge_lines(store, good)
    before = _as_dict(current_counts(spark, store))
    merge_lines(store, bad)
    zeros = good.unionByName(bad).where(F.split("value", "\t")[2].cast("int") == 0)
    assert _as_dict(withdraw_lines(store, bad, zeros)) == before


def test_failed_withdrawal_changes_nothing_later_either(spark, scratch_dir, monkeypatch):
    store = f"{scratch_dir}/store"
    good, bad, new = (
        corpus_lines(spark, values, start_id=start)
        for values, start in ((F1_LINES, 0), (["fig\t1990\t3", "red\t1990\t10"], 100), (["wine\t1995\t5"], 200))
    )
    merge_lines(store, good)
    before = _as_dict(current_counts(spark, store))
    full = _as_dict(merge_lines(store, bad))

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(merge, "_write_counts", fail)
        with pytest.raises(OSError):
            withdraw_lines(store, bad, good.unionByName(bad))
    assert _as_dict(current_counts(spark, store)) == full
    assert _as_dict(merge_lines(store, bad)) == full  # still applied, so not counted again
    wine = ("eng", 1990, "wine", None)
    assert _as_dict(merge_lines(store, new)) == full | {wine: full[wine] + 5}
    assert _as_dict(withdraw_lines(store, bad, good.unionByName(bad).unionByName(new))) == before | {wine: before[wine] + 5}
    assert _as_dict(merge_lines(store, bad)) == full | {wine: full[wine] + 5}


def test_report_covers_merges_that_did_not_renew_it(spark, scratch_dir):
    store, once = f"{scratch_dir}/store", f"{scratch_dir}/once"
    first = corpus_lines(spark, F1_LINES)
    second = corpus_lines(spark, ["strong\t1985\t10", "tea\t1985\t30", "ale\t1985\t9", "strong tea\t1985\t7"], start_id=100)
    third = corpus_lines(spark, ["New York\t2001\t3"], start_id=200)
    merge_lines(store, first, report=coll.Settings())
    merge_lines(store, second)
    assert current_report(spark, store) is None
    merge_lines(store, third, report=coll.Settings())
    merge_lines(once, first.unionByName(second).unionByName(third), report=coll.Settings())
    assert sorted(current_report(spark, store).collect()) == sorted(current_report(spark, once).collect())
