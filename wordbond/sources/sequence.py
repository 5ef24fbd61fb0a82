"""Reading corpus records stored as Hadoop SequenceFiles of (LongWritable key, Text value).

Spark has no DataFrame reader for SequenceFiles, so this is the one place where records pass through an RDD.  It is
made and turned into a DataFrame on the JVM side; no record goes through a Python worker.  A corpus that is
read more than once should be converted with :func:`convert_sequence_corpus` and read as Parquet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond import schemas
from wordbond.sources.corpus import corpus_language

KEY_CLASS = "org.apache.hadoop.io.LongWritable"
VALUE_CLASS = "org.apache.hadoop.io.Text"
INPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat"
SCHEMA = "line_id bigint, value string"

# Folders of a language's corpus, by the number of words of its n-grams.
GRAM_FOLDERS = {1: "1gram", 2: "2gram"}


def read_sequence_corpus(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``(line_id, value)`` rows of SequenceFiles; every record is kept, copies included."""
    jvm = spark.sparkContext._jvm
    python, encoders = jvm.org.apache.spark.api.python, jvm.org.apache.spark.sql.Encoders
    records = spark.sparkContext._jsc.newAPIHadoopFile(
        ",".join(paths),
        *(jvm.java.lang.Class.forName(name) for name in (INPUT_FORMAT, KEY_CLASS, VALUE_CLASS)),
        spark.sparkContext._jsc.hadoopConfiguration(),
    )
    # The converter needs its settings only for types other than numbers and text.
    plain = python.WritableToJavaConverter(None)
    pairs = python.PythonHadoopUtil.convertRDD(records.rdd(), plain, plain)
    rows = spark._jsparkSession.createDataset(pairs, encoders.tuple(encoders.LONG(), encoders.STRING()))
    return DataFrame(rows.toDF(), spark).toDF("line_id", "value")


def convert_sequence_corpus(spark: SparkSession, paths: Sequence[str], out_path: str) -> DataFrame:
    """Convert SequenceFiles once to a Parquet table and return the Parquet copy."""
    read_sequence_corpus(spark, paths).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(SCHEMA).parquet(out_path)


def convert_language(spark: SparkSession, root: str, lang: str, out_path: str) -> DataFrame:
    """Convert ``<root>/<lang>/1gram`` and ``2gram`` once to a table of corpus lines that a run can read.

    Keys of sequence files repeat between folders, so every record gets a new ``line_id`` and counts once, repeated
    texts too.  Saving the table fixes the ids.  The files do not say when a record landed: ``landed_at`` is NULL.
    """
    folder = corpus_language(lang)
    parts = [
        read_sequence_corpus(spark, [f"{root}/{folder}/{name}"]).select(F.lit(gram).alias("gram"), "value")
        for gram, name in GRAM_FOLDERS.items()
    ]
    lines = parts[0].unionByName(parts[1]).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(folder).alias("lang"),
        "gram",
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        "value",
    )
    lines.write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(schemas.NGRAM_LINES).parquet(out_path)
