"""The collocation job: from raw corpus lines to the ranked pairs of every decade.

Steps, all DataFrame operators planned by Catalyst:

1. select the language's lines and validate them (malformed lines left out, or fail in strict mode);
2. drop stop words, merge copies of a line, and sum occurrences per n-gram and decade (saved);
3. split word and pair counts, total each decade, attach ``c1``, ``c2`` and ``n`` (saved);
4. score every pair, drop undefined scores, label the phrase, keep the top ``k`` per decade;
5. write the report one folder per decade, rows in rank order.

Exchanges: one to merge copies (keyed on ``line_id``), one for the partial/final count sum,
the lookup joins (broadcast when the word table is small, skew-split otherwise) and one small
exchange for the per-decade top-k after its partial limit.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wordbond.operators.counts import (
    bigram_counts,
    count_ngrams,
    decade_totals,
    dedupe_records,
    unigram_counts,
)
from wordbond.operators.joins import assemble_pair_stats
from wordbond.operators.ranking import order_report, top_by_score
from wordbond.operators.scoring import drop_undefined_scores, label_pairs, score_pairs
from wordbond.operators.stopwords import drop_stop_words, preset
from wordbond.sources.corpus import (
    corpus_language,
    malformed_lines,
    parse_ngram_lines,
    select_corpus,
    valid_records,
)
from wordbond.sources.sequence import convert_language
from wordbond.sources.tables import save_and_reload

logger = logging.getLogger(__name__)

REPORT_COLUMNS = ["decade", "rank", "w1", "w2", "phrase", "c1", "c2", "c12", "n", "log_lambda", "g2"]
RANKED_COLUMNS = ["lang", "decade", "w1", "w2", "c1", "c2", "c12", "n", "log_lambda", "g2", "rank", "phrase"]


@dataclass(frozen=True)
class Settings:
    """How to score and rank: defaults give the strongest pairs first with stable arithmetic.

    ``arithmetic="direct", by="log_lambda"`` reproduces the legacy ranking, which keeps the
    pairs closest to independence.
    """

    k: int = 100
    arithmetic: str = "stable"
    by: str = "g2"
    on_malformed: str = "drop"


COMPAT = Settings(arithmetic="direct", by="log_lambda")


def kept_records(lines: DataFrame, lang: str, stop_words: Collection[str] | DataFrame | None = None,
                 on_malformed: str = "drop") -> DataFrame:
    """Valid records of one language without stop words, one row per ``line_id``."""
    corpus = select_corpus(lines, lang)
    records = valid_records(parse_ngram_lines(corpus), on_malformed)
    words = preset(lang) if stop_words is None else stop_words
    return dedupe_records(drop_stop_words(records, words))


def counts_of(records: DataFrame) -> DataFrame:
    """N-gram counts of deduplicated kept records: (lang, decade, w1, w2, cnt)."""
    return count_ngrams(records)


def pair_stats_of(counts: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """(lang, decade, w1, w2, c1, c2, c12, n) from saved counts (and saved totals, if given)."""
    unigrams = unigram_counts(counts)
    totals = decade_totals(unigrams) if totals is None else totals
    return assemble_pair_stats(bigram_counts(counts), unigrams, totals)


def rank_pairs(pair_stats: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Score, drop undefined scores, label and keep the top ``k`` per (lang, decade)."""
    scored = score_pairs(pair_stats, settings.arithmetic, with_kind=settings.arithmetic == "direct")
    defined = drop_undefined_scores(scored)
    ranked = top_by_score(label_pairs(defined), score=settings.by, k=settings.k)
    extra = ["kind"] if "kind" in ranked.columns else []
    return ranked.select(*RANKED_COLUMNS, *extra)


def find_collocations(lines: DataFrame, lang: str, settings: Settings = Settings(),
                      stop_words: Collection[str] | DataFrame | None = None) -> DataFrame:
    """The whole chain as one lazy plan (nothing saved): ranked pairs of one language."""
    counts = counts_of(kept_records(lines, lang, stop_words, settings.on_malformed))
    return rank_pairs(pair_stats_of(counts), settings)


def report_rows(ranked: DataFrame) -> DataFrame:
    """Report columns of one language's ranked pairs (``lang`` and ``kind`` dropped)."""
    return ranked.select(*REPORT_COLUMNS)


@dataclass
class RunOutputs:
    """Saved outputs of one collocation run; every DataFrame reads from ``out_dir``."""

    out_dir: str
    counts: DataFrame
    pair_stats: DataFrame
    ranked: DataFrame
    report: DataFrame


def run_collocations(lines: DataFrame, lang: str, out_dir: str, settings: Settings = Settings(),
                     stop_words: Collection[str] | DataFrame | None = None) -> RunOutputs:
    """Run the job and save its stages under ``out_dir``.

    Saved: ``counts`` (n-gram counts, per language and decade), ``totals``, ``pair_stats`` and
    ``report`` (one folder per decade, rows in rank order).  The returned DataFrames read the saved
    copies, so later queries on them never rescan the corpus.
    """
    corpus_language(lang)
    root = out_dir.rstrip("/")
    counts = save_and_reload(counts_of(kept_records(lines, lang, stop_words, settings.on_malformed)),
                             f"{root}/counts")
    totals = save_and_reload(decade_totals(unigram_counts(counts)), f"{root}/totals")
    pair_stats = save_and_reload(pair_stats_of(counts, totals), f"{root}/pair_stats")
    ranked = rank_pairs(pair_stats, settings)
    report = save_and_reload(order_report(report_rows(ranked)), f"{root}/report", partition_by=["decade"])
    return RunOutputs(root, counts, pair_stats, ranked, report)


def collocations_from_sequences(spark: SparkSession, root: str, lang: str, out_dir: str,
                                settings: Settings = Settings()) -> RunOutputs:
    """Run the job on a language's sequence files: convert them, set malformed records aside, count and report."""
    lines = convert_language(spark, root, lang, f"{out_dir}/lines")
    malformed = save_and_reload(malformed_lines(lines), f"{out_dir}/quarantine")
    logger.warning("%s: %d malformed records left out", lang, malformed.count())
    return run_collocations(lines, lang, out_dir, settings)
