"""Reading the raw n-gram corpus and turning its lines into typed records.

A corpus line is ``ngram TAB year TAB match_count [TAB more fields...]``.  A line is a valid
record when, after dropping trailing empty fields, it has at least three fields; the n-gram splits
on single spaces into one or two non-empty words; the year is ASCII digits no larger than
2147483647; and the count is ASCII digits within BIGINT range.  Nothing is trimmed or
normalised: words keep their bytes.  The number of words, not the source folder, decides whether a
record is a one-word or a two-word n-gram.

Copies of a line share its ``line_id``; every record is counted once per ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond import schemas
from wordbond.functions.columns import computed_once
from wordbond.functions.parsing import (
    INT_MAX,
    digits_as_bigint,
    is_one_or_two_words,
    space_words,
    tab_fields,
)

# Language arguments accepted by the jobs, and the corpus folder each one selects.
LANGUAGE_ALIASES = {"eng": "eng", "en": "eng", "heb": "heb", "he": "heb"}

RECORD_COLUMNS = list(schemas.RECORDS.fieldNames())


class UnknownLanguageError(ValueError):
    """A language argument for which no stop list exists."""


def corpus_language(lang: str) -> str:
    """Map a language argument to its corpus folder; the match is exact and case-sensitive."""
    try:
        return LANGUAGE_ALIASES[lang]
    except (KeyError, TypeError):
        raise UnknownLanguageError(
            f"no stop list for language {lang!r}; use one of {sorted(LANGUAGE_ALIASES)}"
        ) from None


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its fixed schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_ngram_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read corpus lines stored as Parquet with the fixed ``ngram_lines`` schema."""
    return spark.read.schema(schemas.NGRAM_LINES).parquet(path)


def select_corpus(lines: DataFrame, lang: str) -> DataFrame:
    """Rows of one language's corpus, unparsed; raises for a language without a stop list.

    The filter is on a plain column, so Parquet row groups (or ``lang`` partitions) of other
    languages are skipped at the scan.
    """
    return lines.where(F.col("lang") == corpus_language(lang))


def union_corpora(*inputs: DataFrame) -> DataFrame:
    """Several corpus inputs (such as the one-word and two-word folders) as one, duplicates kept."""
    if not inputs:
        raise ValueError("union_corpora needs at least one input")
    out = inputs[0]
    for other in inputs[1:]:
        out = out.unionByName(other)
    return out


def parse_ngram_lines(lines: DataFrame) -> DataFrame:
    """Parse every line; valid lines get typed fields, the others a quarantine ``reason``.

    Adds ``ngram, w1, w2, year, decade, occurrences`` (NULL for malformed lines) and ``reason``
    (NULL for valid lines) to the input columns.  Column expressions only: one pass, no shuffle,
    no regular expression.
    """
    columns = lines.columns
    split = computed_once(lines, _f=tab_fields("value"))
    ngram = F.get(F.col("_f"), 0)
    split = computed_once(split, _ng=ngram, _ws=space_words(ngram))
    words = F.col("_ws")
    year = digits_as_bigint(F.get(F.col("_f"), 1))
    count = digits_as_bigint(F.get(F.col("_f"), 2))
    reason = (
        F.when(F.size("_f") < 3, F.lit("fields"))
        .when(~is_one_or_two_words(words), F.lit("words"))
        .when(F.coalesce(year > INT_MAX, F.lit(True)), F.lit("year"))
        .when(count.isNull(), F.lit("count"))
    )
    checked = split.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    year_int = F.when(valid, year.cast("int"))
    return checked.select(
        *columns,
        "reason",
        F.when(valid, F.col("_ng")).alias("ngram"),
        F.when(valid, F.get(words, 0)).alias("w1"),
        F.when(valid, F.get(words, 1)).alias("w2"),
        year_int.alias("year"),
        (year_int - F.pmod(year_int, F.lit(10))).alias("decade"),
        F.when(valid, count).alias("occurrences"),
    )


def _strict_guard(reason: Column) -> Column:
    """A filter that fails the task on the first malformed line."""
    return F.when(reason.isNull(), F.lit(True)).otherwise(
        F.raise_error(
            F.concat(F.lit("malformed corpus line "), F.col("line_id").cast("string"), F.lit(": "), reason)
        )
    )


def valid_records(parsed: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Keep the valid rows of :func:`parse_ngram_lines` (all rows, copies not yet merged).

    ``on_malformed="drop"`` leaves malformed lines out; ``"strict"`` fails on the first one.
    """
    if on_malformed == "strict":
        return parsed.where(_strict_guard(F.col("reason")))
    if on_malformed != "drop":
        raise ValueError("on_malformed must be 'drop' or 'strict'")
    return parsed.where(F.col("reason").isNull())


def load_ngram_records(lines: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """Typed records, one per distinct ``line_id`` (copies merged), malformed lines left out.

    Copies of a line are identical rows and are merged with a hash ``distinct``: Spark pre-merges
    them inside each map task, so a line delivered millions of times costs one row per task.
    """
    records = valid_records(parse_ngram_lines(lines), on_malformed).select(*RECORD_COLUMNS)
    return records.distinct()


def malformed_lines(lines: DataFrame) -> DataFrame:
    """One row per distinct malformed ``line_id``: ``line_id, lang, value, reason``."""
    parsed = parse_ngram_lines(lines)
    return (
        parsed.where(F.col("reason").isNotNull())
        .select("line_id", "lang", "value", "reason")
        .distinct()
    )
