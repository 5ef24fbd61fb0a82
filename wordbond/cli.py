"""Command line: launch a collocation run for one language, or start one of its steps alone.

    spark-submit -m wordbond.cli launch --lang eng --lines s3://bucket/ngram_lines/ --out s3://bucket/runs/r1

Steps count, first_count, second_count and score run in order; each writes its folder under
``--out`` and logs started, then succeeded or failed, to ``--out/step_log``.  Launching again with the same
``--out`` continues after the last step that succeeded.  The process exits with status 2 for a language without a stop
list (before any step) and 1 when a step fails.

``convert-sequences`` turns a language's sequence files (``<input>/<lang>/1gram`` and ``2gram``) into such lines once.

The steps can also be started one by one; each reads the text folder that the step before it wrote:

    spark-submit -m wordbond.cli count --lang eng --lines s3://bucket/ngram_lines/ --out s3://bucket/counts
    spark-submit -m wordbond.cli first-count --input s3://bucket/counts --out s3://bucket/pairs_c1
    spark-submit -m wordbond.cli second-count --input s3://bucket/pairs_c1 --out s3://bucket/pair_stats
    spark-submit -m wordbond.cli score --input s3://bucket/pair_stats --out s3://bucket/report
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from wordbond.plans import stage_folders
from wordbond.plans.collocations import COMPAT, Settings
from wordbond.plans.run_jobs import launch
from wordbond.session import build_session
from wordbond.sources.corpus import UnknownLanguageError, corpus_language, read_ngram_lines
from wordbond.sources.sequence import convert_language


# Steps that read a text folder and write the next one.
FOLDER_STEPS = {
    "first-count": stage_folders.attach_first_counts,
    "second-count": stage_folders.attach_second_counts,
    "score": stage_folders.score_into,
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordbond")
    sub = parser.add_subparsers(dest="command", required=True)
    launched = sub.add_parser("launch", help="count, attach counts, score and rank one language")
    counted = sub.add_parser("count", help="count one language's n-grams into a text folder")
    converted = sub.add_parser("convert-sequences", help="turn one language's sequence files into corpus lines")
    converted.add_argument("--input", required=True, help="folder that holds one folder of sequence files per language")
    for command in (launched, counted):
        command.add_argument("--lines", required=True, help="Parquet corpus lines (ngram_lines schema)")
    for command in (launched, counted, converted):
        command.add_argument("--lang", required=True, help="eng/en or heb/he")
        command.add_argument("--out", required=True, help="folder for the output")
    launched.add_argument("--legacy", action="store_true", help="direct arithmetic, ranked by log_lambda")
    launched.add_argument("--strict", action="store_true", help="fail on the first malformed line")
    for name in FOLDER_STEPS:
        step = sub.add_parser(name, help="read the previous step's text folder and write the next one")
        step.add_argument("--input", required=True, help="text folder that the previous step wrote")
        step.add_argument("--out", required=True, help="folder for the output")
    return parser


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    out = args.out.rstrip("/")
    if args.command in FOLDER_STEPS:
        FOLDER_STEPS[args.command](spark, args.input, out)
    elif args.command == "convert-sequences":
        convert_language(spark, args.input.rstrip("/"), args.lang, out)
    elif args.command == "count":
        stage_folders.count_into(read_ngram_lines(spark, args.lines), args.lang, out)
    else:
        base = COMPAT if args.legacy else Settings()
        settings = Settings(base.k, base.arithmetic, base.by, "strict" if args.strict else "drop")
        launch(read_ngram_lines(spark, args.lines), args.lang, out, settings)


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    try:
        if args.command not in FOLDER_STEPS:
            corpus_language(args.lang)
    except UnknownLanguageError as exc:
        print(exc, file=sys.stderr)
        return 2
    spark = build_session(f"wordbond-{args.command}")
    try:
        _run(spark, args)
    except Exception as exc:
        print(f"run failed: {type(exc).__name__}: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
