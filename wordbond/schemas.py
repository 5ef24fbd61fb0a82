"""Fixed schemas of the raw tables and of the relations passed between steps.

Raw tables are always read with these schemas, never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw corpus records: one tab-separated n-gram line per row, tagged with its language and folder.
NGRAM_LINES = _schema(
    ("line_id", LongType()),
    ("lang", StringType()),
    ("gram", IntegerType()),
    ("landed_at", TimestampNTZType()),
    ("value", StringType()),
)

# A user-maintained stop list.
STOP_TERMS = _schema(("term_id", LongType()), ("lang", StringType()), ("word", StringType()))

# Text lines of stage outputs left by runs that stopped.
SAVED_STAGES = _schema(
    ("line_id", LongType()),
    ("run_id", LongType()),
    ("stage", StringType()),
    ("value", StringType()),
)

# Step events of launched runs.
STEP_LOG = _schema(
    ("event_id", LongType()),
    ("run_id", LongType()),
    ("lang", StringType()),
    ("step", StringType()),
    ("status", StringType()),
    ("logged_at", TimestampNTZType()),
    ("message", StringType()),
)

TABLES = {
    "ngram_lines": NGRAM_LINES,
    "stop_terms": STOP_TERMS,
    "saved_stages": SAVED_STAGES,
    "step_log": STEP_LOG,
}

# Typed corpus records after validation.
RECORDS = _schema(
    ("line_id", LongType()),
    ("lang", StringType()),
    ("landed_at", TimestampNTZType()),
    ("ngram", StringType()),
    ("w1", StringType()),
    ("w2", StringType()),
    ("year", IntegerType()),
    ("decade", IntegerType()),
    ("occurrences", LongType()),
)

COUNTS = _schema(
    ("lang", StringType()),
    ("decade", IntegerType()),
    ("w1", StringType()),
    ("w2", StringType()),
    ("cnt", LongType()),
)

PAIR_STATS = _schema(
    ("lang", StringType()),
    ("decade", IntegerType()),
    ("w1", StringType()),
    ("w2", StringType()),
    ("c1", LongType()),
    ("c2", LongType()),
    ("c12", LongType()),
    ("n", LongType()),
)

# Report rows of one language: the ranked pairs of every decade.
REPORT = _schema(
    ("decade", IntegerType()),
    ("rank", IntegerType()),
    ("w1", StringType()),
    ("w2", StringType()),
    ("phrase", StringType()),
    ("c1", LongType()),
    ("c2", LongType()),
    ("c12", LongType()),
    ("n", LongType()),
    ("log_lambda", DoubleType()),
    ("g2", DoubleType()),
)
REPORT_COLUMNS = list(REPORT.fieldNames())

__all__ = [
    "COUNTS",
    "NGRAM_LINES",
    "PAIR_STATS",
    "RECORDS",
    "REPORT",
    "REPORT_COLUMNS",
    "SAVED_STAGES",
    "STEP_LOG",
    "STOP_TERMS",
    "TABLES",
]
