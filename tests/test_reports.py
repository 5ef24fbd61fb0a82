"""Saved reports: the order of their rows, and replacing a part of one."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path

from builders import F1_LINES, corpus_lines

from wordbond.plans import collocations as coll
from wordbond.plans.score_jobs import ordered_report, replace_decade


def test_ordered_report_delivers_each_decade_together_and_ranked(spark, data_root):
    rows = ordered_report(spark, f"{data_root}/sf0.001").collect()
    decades = [(decade, [row["rank"] for row in group]) for decade, group in groupby(rows, key=lambda row: row["decade"])]
    assert len(decades) == len({decade for decade, _ in decades}) > 1
    assert all(ranks == list(range(1, len(ranks) + 1)) for _, ranks in decades)


def test_replacing_a_decade_leaves_the_others_byte_for_byte(spark, scratch_dir):
    run = coll.run_collocations(corpus_lines(spark, F1_LINES), "eng", f"{scratch_dir}/run")
    report = Path(run.out_dir, "report")

    def files(decade: int) -> dict:
        return {path.name: path.read_bytes() for path in Path(report, f"decade={decade}").iterdir()}

    kept, old = files(2000), files(1990)
    more = corpus_lines(spark, [*F1_LINES, "strong wine\t1996\t30", "New York\t2001\t4"])
    renewed = replace_decade(run, more, "eng", 1990).collect()
    expected = coll.report_rows(coll.find_collocations(more, "eng")).where("decade = 1990").collect()
    assert sorted(renewed) == sorted(expected)
    assert files(2000) == kept and files(1990) != old
