"""Small corpora built by the tests."""

from __future__ import annotations

import datetime as dt

from wordbond import schemas

LANDED = dt.datetime(2026, 2, 2, 0, 0, 0)


def corpus_lines(spark, values, lang="eng", start_id=0):
    """Corpus lines for ``values`` (one n-gram line each), gram taken from the word count."""
    rows = []
    for i, value in enumerate(values):
        gram = 2 if " " in value.split("\t")[0] else 1
        rows.append((start_id + i, lang, gram, LANDED + dt.timedelta(seconds=i), value))
    return spark.createDataFrame(rows, schemas.NGRAM_LINES)


# The small English corpus of the worked example: decade edges, sums across years, extra fields,
# a stop word in each position and case variants.
F1_LINES = [
    "red\t1990\t10\t7\t3",
    "red\t1999\t20",
    "wine\t1995\t20",
    "tea\t1995\t40",
    "strong\t1995\t10",
    "the\t1995\t500",
    "red wine\t1990\t5",
    "red wine\t1999\t10",
    "red tea\t1995\t12",
    "strong tea\t1995\t8",
    "strong wine\t1995\t1",
    "the wine\t1995\t4",
    "wine of\t1995\t3",
    "New\t2000\t5",
    "York\t2000\t5",
    "The\t2009\t10",
    "New York\t2000\t5",
    "York The\t2009\t1",
]
