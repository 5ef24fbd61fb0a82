"""The text layouts of saved stages and reports written by the legacy four-step runs.

Decades are written as ``year / 10`` (``199``) in the three stage layouts and as the four-digit
year (``1990``) in the report.  ``*`` is reserved: it stands for "all words" in the first two
layouts, so a real ``*`` token cannot be written there.

========  ===================================================================================
counts    ``ngram, 199<TAB>cnt`` and a total line ``*, 199<TAB>n``
pairs_c1  ``w1, w2, 199<TAB>c1, -1, c12``, ``*, w, 199<TAB>-1, cnt, -1``, ``*, *, 199<TAB>n, -1, -1``
pair_stats ``w1, w2, 199<TAB>c1, c2, c12, n``
report    ``1990<TAB>w1 w2 : score`` with the score in Java double notation
========  ===================================================================================

Readers match each whole line against an anchored pattern and skip (or quarantine) the rest.
Patterns are applied JVM-side with ``regexp_extract``; numbers are checked to fit in BIGINT.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordbond.functions.columns import computed_once
from wordbond.sources.fs import child_names
from wordbond.sources.tables import literal_rows

# Whole-line patterns of the three stage layouts (Java regex; \z is the very end of the value).
COUNTS_PATTERN = r"^([^\n]*), (-?\d+)\t(-?\d+)\z"
PAIRS_C1_PATTERN = r"^([^ ]+), ([^ ]+), (-?\d+)\t(-?\d+), (-?\d+), (-?\d+)\z"
PAIR_STATS_PATTERN = r"^([^ ]+), ([^ ]+), (-?\d+)\t(-?\d+), (-?\d+), (-?\d+), (-?\d+)\z"

RESERVED = "*"


def java_double(c: Column) -> Column:
    """A double as Java's ``Double.toString`` prints it (``-1.234E-5``, ``-Infinity``)."""
    return c.cast("string")


def _decade(written: Column) -> Column:
    """Decade from the written ``year / 10``; NULL when it does not fit an INT."""
    return F.try_multiply(written, F.lit(10)).try_cast("int")


# ---- writers ------------------------------------------------------------------------------------

def _fail_on_reserved(value: Column, *words: Column) -> Column:
    bad = F.lit(False)
    for w in words:
        bad = bad | F.coalesce((w == RESERVED) | w.contains("\n"), F.lit(False))
    message = F.lit("the reserved token '*' and line breaks cannot be written: ")
    return F.when(bad, F.raise_error(F.concat(message, value))).otherwise(value)


def _written_decade(decade: Column) -> Column:
    """``1990`` -> ``'199'``: decades are multiples of ten."""
    return F.floor(decade / F.lit(10)).cast("string")


def counts_lines(stage_rows: DataFrame) -> DataFrame:
    """Lines of the counts layout from rows ``kind, decade, w1, w2, cnt`` (kind 'ngram' or 'total').

    Fails when a word is the reserved ``*``.
    """
    ngram = F.concat_ws(" ", "w1", "w2")
    key = F.when(F.col("kind") == "total", F.lit(RESERVED)).otherwise(ngram)
    value = F.concat(key, F.lit(", "), _written_decade(F.col("decade")), F.lit("\t"), F.col("cnt").cast("string"))
    return stage_rows.select(_fail_on_reserved(value, F.col("w1"), F.col("w2")).alias("value"))


def pairs_c1_lines(pairs: DataFrame, unigrams: DataFrame, totals: DataFrame) -> DataFrame:
    """Lines of the pairs_c1 layout: pairs with ``c1``, word lines and total lines.

    ``pairs`` has ``decade, w1, w2, c1, c12``; ``unigrams`` ``decade, word, cnt``; ``totals``
    ``decade, n``; any extra key columns (such as ``run_id``) are kept.
    """
    d = _written_decade(F.col("decade"))
    pair_value = F.concat(
        F.col("w1"), F.lit(", "), F.col("w2"), F.lit(", "), d, F.lit("\t"),
        F.col("c1").cast("string"), F.lit(", -1, "), F.col("c12").cast("string"),
    )
    word_value = F.concat(F.lit("*, "), F.col("word"), F.lit(", "), d, F.lit("\t-1, "), F.col("cnt").cast("string"), F.lit(", -1"))
    total_value = F.concat(F.lit("*, *, "), d, F.lit("\t"), F.col("n").cast("string"), F.lit(", -1, -1"))
    extra = [c for c in pairs.columns if c not in ("decade", "w1", "w2", "c1", "c12", "lang")]
    return (
        pairs.select(*extra, _fail_on_reserved(pair_value, F.col("w1"), F.col("w2")).alias("value"))
        .unionByName(unigrams.select(*extra, _fail_on_reserved(word_value, F.col("word")).alias("value")))
        .unionByName(totals.select(*extra, total_value.alias("value")))
    )


def pair_stats_lines(stats: DataFrame) -> DataFrame:
    """Lines of the pair_stats layout; extra key columns (such as ``run_id``) are kept."""
    d = _written_decade(F.col("decade"))
    value = F.concat(
        F.col("w1"), F.lit(", "), F.col("w2"), F.lit(", "), d, F.lit("\t"),
        F.concat_ws(", ", *(F.col(c).cast("string") for c in ("c1", "c2", "c12", "n"))),
    )
    extra = [c for c in stats.columns if c not in ("decade", "w1", "w2", "c1", "c2", "c12", "n", "lang")]
    return stats.select(*extra, value.alias("value"))


def report_value(score: str) -> Column:
    """The report line ``1990<TAB>w1 w2 : score``."""
    return F.concat(
        F.col("decade").cast("string"), F.lit("\t"), F.col("phrase"), F.lit(" : "), java_double(F.col(score))
    )


def write_report_text(report: DataFrame, path: str, score: str = "g2") -> None:
    """Write the report of one run as text, one folder per decade, lines of a decade in rank order."""
    write_report_lines(report.select("decade", "rank", report_value(score).alias("value")), path, ["decade"])


def write_report_lines(ranked: DataFrame, path: str, groups: Sequence[str]) -> None:
    """Write ``value`` lines, one folder per group, lines of a group in the order of ``rank``.

    Each group is routed to one task and sorted there, so its folder holds one file in rank order; a report has at
    most ``k`` rows per group.
    """
    (
        ranked.repartition(*groups)
        .sortWithinPartitions(*groups, "rank")
        .select(*groups, "value")
        .write.mode("errorifexists")
        .partitionBy(*groups)
        .text(path)
    )


REPORT_PATTERN = r"^\d+\t([^\n]*) : (\S+)\z"


def read_lines(spark: SparkSession, path: str, groups: Sequence[str] = ()) -> DataFrame:
    """Lines written with one folder per value of ``groups``: the groups, then ``value``.

    Without lines there are no group folders to tell the columns from, so an empty output is recognised by that.
    """
    types = {"run_id": "bigint", "decade": "int"}
    keys = {group: types.get(group, "string") for group in groups}
    if groups and not any(name.startswith(f"{groups[0]}=") for name in child_names(spark, path)):
        columns = ", ".join(f"{group} {kind}" for group, kind in {**keys, "value": "string"}.items())
        return literal_rows(spark, StructType.fromDDL(columns), [])
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*(F.col(group).cast(kind).alias(group) for group, kind in keys.items()), "value")


def read_report_text(spark: SparkSession, path: str, groups: Sequence[str] = ("decade",)) -> DataFrame:
    """Read report folders back as the groups, ``rank``, ``phrase``, ``log_lambda`` and ``value``.

    ``rank`` is the line's position in its folder; ``log_lambda`` is the score as written.
    """
    raw = read_lines(spark, path, groups).select(
        *groups, "value", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos")
    )
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy("_file", "_pos"))
    return raw.select(
        *groups,
        rank.cast("int").alias("rank"),
        F.regexp_extract("value", REPORT_PATTERN, 1).alias("phrase"),
        F.regexp_extract("value", REPORT_PATTERN, 2).try_cast("double").alias("log_lambda"),
        "value",
    )


def write_lines(lines: DataFrame, path: str, partition_by: tuple[str, ...] = (), compression: str = "none") -> None:
    """Write a ``value`` column (plus partition columns) as text folders."""
    writer = lines.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path, compression=compression)


# ---- readers ------------------------------------------------------------------------------------

def _groups(stage: DataFrame, pattern: str, numeric: dict[str, int], text: dict[str, int]) -> DataFrame:
    """Match every line once and add its groups: text groups as strings, numeric ones as BIGINT.

    Groups are NULL when the whole line does not match; a numeric group is NULL when it does
    not fit in BIGINT.  The groups are computed once per line (see ``computed_once``), so the
    checks that follow never re-run the pattern.
    """
    v = F.col("value")
    matched = v.rlike(pattern)
    cols = {name: F.when(matched, F.regexp_extract(v, pattern, i)) for name, i in text.items()}
    cols.update({name: F.when(matched, F.regexp_extract(v, pattern, i).try_cast("bigint"))
                 for name, i in numeric.items()})
    cols["_matched"] = F.coalesce(matched, F.lit(False))
    return computed_once(stage, **cols)


def parse_counts_lines(stage: DataFrame) -> DataFrame:
    """Parse counts-layout lines; adds ``kind, decade, w1, w2, cnt`` and ``valid``.

    A line is valid when it matches the whole pattern, the count is >= 0, and the key is ``*`` or
    one or two non-empty words separated by single spaces.  The key is the greedy first group, so
    a token ending in a comma (``wine,, 185``) is read as ``wine,``.
    """
    cols = stage.columns
    g = _groups(stage, COUNTS_PATTERN, {"_d": 2, "_c": 3}, {"_k": 1})
    g = computed_once(g, _ws=F.split(F.col("_k"), " ", -1), _decade=_decade(F.col("_d")))
    key, cnt, words = F.col("_k"), F.col("_c"), F.col("_ws")
    n_words = F.size(words)
    w1, w2 = F.get(words, 0), F.get(words, 1)
    is_total = key == RESERVED
    words_ok = (n_words <= 2) & (w1 != "") & ((n_words == 1) | (w2 != ""))
    valid = F.coalesce(
        F.col("_matched") & F.col("_decade").isNotNull() & cnt.isNotNull() & (cnt >= 0) & (is_total | words_ok),
        F.lit(False),
    )
    kind = F.when(is_total, F.lit("total")).when(n_words == 1, F.lit("word")).otherwise(F.lit("pair"))
    g = g.withColumn("valid", valid)
    ok = F.col("valid")
    return g.select(
        *[c for c in cols if c not in ("kind", "decade", "w1", "w2", "cnt")],
        "valid",
        F.when(ok, kind).alias("kind"),
        F.when(ok, F.col("_decade")).alias("decade"),
        F.when(ok & ~is_total, w1).alias("w1"),
        F.when(ok & ~is_total, w2).alias("w2"),
        F.when(ok, cnt).alias("cnt"),
    )


def parse_pairs_c1_lines(stage: DataFrame) -> DataFrame:
    """Parse pairs_c1-layout lines; adds ``kind, decade, w1, w2, c1, c12, cnt, n`` and ``valid``."""
    cols = stage.columns
    g = _groups(stage, PAIRS_C1_PATTERN, {"_d": 3, "_x": 4, "_y": 5, "_z": 6}, {"_a": 1, "_b": 2})
    g = computed_once(g, _decade=_decade(F.col("_d")))
    a, b, x, y, z = (F.col(c) for c in ("_a", "_b", "_x", "_y", "_z"))
    star_a, star_b = a == RESERVED, b == RESERVED
    matched = F.col("_matched") & F.col("_decade").isNotNull() & x.isNotNull() & y.isNotNull() & z.isNotNull()
    kind = (
        F.when(matched & star_a & star_b & (x >= 0) & (y == -1) & (z == -1), F.lit("total"))
        .when(matched & star_a & ~star_b & (x == -1) & (z == -1) & (y >= 0), F.lit("word"))
        .when(matched & ~star_a & ~star_b & (x >= 0) & (y == -1) & (z >= 0), F.lit("pair"))
    )
    g = g.withColumn("kind", kind)
    k = F.col("kind")
    return g.select(
        *[c for c in cols if c not in ("kind", "decade", "w1", "w2", "c1", "c12", "cnt", "n")],
        k.isNotNull().alias("valid"),
        "kind",
        F.when(k.isNotNull(), F.col("_decade")).alias("decade"),
        F.when(k == "pair", a).alias("w1"),
        F.when(k.isin("pair", "word"), b).alias("w2"),
        F.when(k == "pair", x).alias("c1"),
        F.when(k == "pair", z).alias("c12"),
        F.when(k == "word", y).alias("cnt"),
        F.when(k == "total", x).alias("n"),
    )


def parse_pair_stats_lines(stage: DataFrame) -> DataFrame:
    """Parse pair_stats-layout lines; adds ``decade, w1, w2, c1, c2, c12, n`` and ``valid``."""
    cols = stage.columns
    g = _groups(stage, PAIR_STATS_PATTERN, {"_d": 3, "_c1": 4, "_c2": 5, "_c12": 6, "_n": 7}, {"_w1": 1, "_w2": 2})
    g = computed_once(g, _decade=_decade(F.col("_d")))
    c1, c2, c12, n = (F.col(c) for c in ("_c1", "_c2", "_c12", "_n"))
    valid = F.coalesce(
        F.col("_matched") & F.col("_decade").isNotNull() & (c1 >= 0) & (c2 >= 0) & (c12 >= 0) & (n >= 0),
        F.lit(False),
    )
    g = g.withColumn("valid", valid)
    ok = F.col("valid")
    return g.select(
        *[c for c in cols if c not in ("decade", "w1", "w2", "c1", "c2", "c12", "n")],
        "valid",
        F.when(ok, F.col("_decade")).alias("decade"),
        F.when(ok, F.col("_w1")).alias("w1"),
        F.when(ok, F.col("_w2")).alias("w2"),
        F.when(ok, c1).alias("c1"),
        F.when(ok, c2).alias("c2"),
        F.when(ok, c12).alias("c12"),
        F.when(ok, n).alias("n"),
    )
