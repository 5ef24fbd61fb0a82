"""Saving relations as Parquet tables and reading them back with their exact schemas.

Jobs save every stage they finish.  Reading the saved table back cuts the lineage: later steps
and retried tasks start from shared storage instead of recomputing the corpus scan, and a lost
executor costs only its own tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, optionally one folder per value of ``partition_by``.

    An existing folder is an error by default: the library never deletes data it did not write.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def load_table(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a saved table with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def save_and_reload(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` and return the saved copy, with the same columns and types."""
    save_table(df, path, partition_by)
    return load_table(df.sparkSession, path, df)


def literal_rows(spark: SparkSession, schema: StructType, rows: list[tuple]) -> DataFrame:
    """A small DataFrame of literal rows built JVM-side (no Python worker is started)."""
    if not rows:
        return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields))
    frames = [
        spark.range(1).select(*(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)))
        for row in rows
    ]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
