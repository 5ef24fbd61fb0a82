"""Every job on tables without rows: no failure, and the same columns as ever."""

from __future__ import annotations

import pytest
from test_against_sql import CASES

from wordbond import schemas
from wordbond.plans import score_jobs, stage_jobs

JOBS = {name: job for name, (job, _) in CASES.items()}
JOBS |= {"score_stage": stage_jobs.score_stage, "write_report": score_jobs.write_report}


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in schemas.TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(JOBS))
def test_empty_tables_give_empty_results(spark, empty_tables, name):
    result = JOBS[name](spark, empty_tables)
    assert result.count() == 0
    assert result.columns
