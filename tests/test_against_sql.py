"""Every job with a plain-SQL statement of its result is compared with DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest
from frames import compare, duckdb_result

from wordbond.plans import corpus_jobs as cj
from wordbond.plans import reference_sql as R
from wordbond.plans import run_jobs as rj
from wordbond.plans import score_jobs as sj
from wordbond.plans import stage_folders as sf
from wordbond.plans import stage_jobs as st

CASES = {
    "load_ngram_records": (cj.load_ngram_records, R.RECORDS_SQL),
    "malformed_lines": (cj.malformed_lines, R.MALFORMED_LINES_SQL),
    "select_corpus": (cj.select_corpus, R.HEBREW_LINES_SQL),
    "union_corpora": (cj.union_corpora, R.ENGLISH_LINES_SQL),
    "decade_buckets": (cj.decade_buckets, R.DECADE_BUCKETS_SQL),
    "stop_words_eng": (cj.stop_words_eng, R.ENGLISH_KEPT_SQL),
    "stop_words_heb": (cj.stop_words_heb, R.HEBREW_KEPT_SQL),
    "stop_words_table": (cj.stop_words_table, R.TABLE_STOP_LIST_KEPT_SQL),
    "replayed_records": (cj.replayed_records, R.REPLAYED_RECORDS_SQL),
    "ngram_counts": (cj.ngram_counts, R.NGRAM_COUNTS_SQL),
    "unigram_counts": (cj.unigram_counts, R.UNIGRAM_COUNTS_SQL),
    "bigram_counts": (cj.bigram_counts, R.BIGRAM_COUNTS_SQL),
    "decade_totals": (cj.decade_totals, R.DECADE_TOTALS_SQL),
    "join_first_count": (cj.join_first_count, R.FIRST_COUNT_SQL),
    "join_second_count": (cj.join_second_count, R.SECOND_COUNT_SQL),
    "pair_stats": (cj.pair_stats, R.PAIR_STATS_SQL),
    "count_stage": (cj.count_stage, R.ENGLISH_COUNT_STAGE_SQL),
    "decade_vocabulary": (cj.decade_vocabulary, R.DECADE_VOCABULARY_SQL),
    "top_words_per_decade": (cj.top_words_per_decade, R.TOP_WORDS_SQL),
    "reserved_tokens": (cj.reserved_tokens, R.RESERVED_TOKENS_SQL),
    "corpus_profile": (cj.corpus_profile, R.CORPUS_PROFILE_SQL),
    "late_records": (cj.late_records, R.LATE_RECORDS_SQL),
    "merge_new_lines": (cj.merge_new_lines, R.NGRAM_COUNTS_SQL),
    "llr_stable": (sj.llr_stable, R.STABLE_SCORES_SQL),
    "llr_direct": (sj.llr_direct, R.DIRECT_SCORES_SQL),
    "defined_scores": (sj.defined_scores, R.DEFINED_SCORES_SQL),
    "labelled_pairs": (sj.labelled_pairs, R.LABELLED_PAIRS_SQL),
    "top_by_g2": (sj.top_by_g2, R.TOP_BY_G2_SQL),
    "top_by_log_lambda": (sj.top_by_log_lambda, R.TOP_BY_LOG_LAMBDA_SQL),
    "ordered_report": (sj.ordered_report, R.ENGLISH_TOP_BY_G2_SQL),
    "direct_vs_stable": (sj.direct_vs_stable, R.DIRECT_VS_STABLE_SQL),
    "rank_agreement": (sj.rank_agreement, R.RANK_AGREEMENT_SQL),
    "collocations": (sj.collocations, R.ENGLISH_COLLOCATIONS_SQL),
    "collocations_compat": (sj.collocations_compat, R.ENGLISH_COLLOCATIONS_COMPAT_SQL),
    "collocations_heb": (sj.collocations_heb, R.HEBREW_COLLOCATIONS_SQL),
    "collocations_heb_compat": (sj.collocations_heb_compat, R.HEBREW_COLLOCATIONS_COMPAT_SQL),
    "collocations_custom_stops": (sj.collocations_custom_stops, R.ENGLISH_TABLE_STOPS_COLLOCATIONS_SQL),
    "replace_decade_report": (sj.replace_decade_report, R.ENGLISH_1990_REPORT_SQL),
    "new_top_pairs": (sj.new_top_pairs, R.NEW_TOP_PAIRS_SQL),
    "pair_trends": (sj.pair_trends, R.PAIR_TRENDS_SQL),
    "read_counts": (st.read_counts, R.READ_COUNTS_SQL),
    "read_pairs_c1": (st.read_pairs_c1, R.READ_PAIRS_C1_SQL),
    "read_pair_stats": (st.read_pair_stats, R.READ_PAIR_STATS_SQL),
    "stage_quarantine": (st.stage_quarantine, R.STAGE_QUARANTINE_SQL),
    "inconsistent_pair_stats": (st.inconsistent_pair_stats, R.INCONSISTENT_PAIR_STATS_SQL),
    "first_count_stage": (st.first_count_stage, R.FIRST_COUNT_STAGE_SQL),
    "second_count_stage": (st.second_count_stage, R.SECOND_COUNT_STAGE_SQL),
    "resume_from_counts": (st.resume_from_counts, R.RESUME_FROM_COUNTS_SQL),
    "resume_from_pairs_c1": (st.resume_from_pairs_c1, R.RESUME_FROM_PAIRS_C1_SQL),
    "resume_from_pair_stats": (st.resume_from_pair_stats, R.RESUME_FROM_PAIR_STATS_SQL),
    "write_stage": (st.write_stage, R.WRITE_STAGE_HEBREW_SQL),
    "write_stage_parquet": (st.write_stage_parquet, R.ENGLISH_COUNT_STAGE_SQL),
    "convert_corpus": (st.convert_corpus, R.RECORDS_SQL),
    "stage_folder_chain": (sf.stage_folder_chain, R.HEBREW_REPORT_LINES_SQL),
    "run_status": (rj.run_status, R.RUN_STATUS_SQL),
    "failed_steps": (rj.failed_steps, R.FAILED_STEPS_SQL),
    "restart_point": (rj.restart_point, R.RESTART_POINT_SQL),
    "restart_runs": (rj.restart_runs, R.RESTART_RUNS_SQL),
    "launch_run": (rj.launch_run, R.ENGLISH_COLLOCATIONS_SQL),
}

# The odd tables (nulls, repeated rows and keys) run the corpus and stage paths end to end.
ODD_CASES = [
    "load_ngram_records", "malformed_lines", "ngram_counts", "pair_stats", "llr_direct", "collocations",
    "collocations_heb_compat", "collocations_custom_stops", "read_counts", "read_pairs_c1",
    "stage_quarantine", "resume_from_pairs_c1", "run_status", "restart_point", "corpus_profile",
]


def _check(spark, tables_dir, name):
    job, sql = CASES[name]
    got = job(spark, tables_dir).toPandas()
    expected = duckdb_result(tables_dir, sql)
    problems = compare(got, expected)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_small(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ["collocations", "collocations_compat", "pair_stats", "restart_runs", "read_counts"])
def test_job_matches_sql_sf001(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.01", name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_odd(spark, data_root, name):
    odd = os.path.join(os.path.dirname(data_root), "odd") if not os.path.isdir(f"{data_root}/odd") else f"{data_root}/odd"
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    _check(spark, odd, name)


def test_merge_matches_sql_where_cutoff_splits_corpus(spark, data_root):
    # At sf0.1 lines land on both sides of the merge cutoff, so the second merge has real work.
    _check(spark, f"{data_root}/sf0.1", "merge_new_lines")
