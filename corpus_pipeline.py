"""From raw documents to encoded training texts, in five stages.

Every stage is a function of (spark, docs, tables): it gets what the stage before it kept, and ``tables`` is the folder
with the labels and benchmark it also needs.  All but the last return documents with their columns as they
came.  `run` writes each stage's result and reads it back for the next one, so a lost executor
costs part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordbond.llm.bpe import encode_texts
from wordbond.llm.contamination import find_contamination
from wordbond.llm.quality import fit_line_field, judge_quality
from wordbond.llm.simhash import near_duplicate_groups
from wordbond.llm.toxicity import fit_toxicity, score_toxicity
from wordbond.session import work_dir
from wordbond.sources.tables import save_and_reload


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one value beside its text, so that an operator hands it on with its verdict."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "text")


def _keyed_rows(docs: DataFrame) -> DataFrame:
    """Rows (doc, text, key), saved so that keys stay: ids may be null or repeated, keys are not."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("key"))
    rows = save_and_reload(rows, f"{work_dir(docs.sparkSession, 'pipeline')}/keyed")
    return rows.select("doc", F.col("doc.text").alias("text"), "key")


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose key is not in ``rejected(key)``, which is saved first so that its size is known to the join."""
    keys = save_and_reload(rejected, f"{work_dir(rows.sparkSession, 'pipeline')}/rejected")
    return rows.join(keys, "key", "left_anti").select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return score_toxicity(_whole_rows(docs), model, id_col="doc").where("score < 0.5").select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents that pass the fixed rules and mostly consist of content lines."""
    field = fit_line_field(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return judge_quality(_whole_rows(docs), field, id_col="doc").where("kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every group of near copies: one with the smallest id, or with none if no id is known."""
    rows = _keyed_rows(docs)
    ranked = rows.select("text", F.struct(F.col("doc.doc_id").isNull().alias("unknown"), "doc.doc_id", "key").alias("rank"))
    groups = near_duplicate_groups(ranked, id_col="rank")
    return _without(rows, groups.where("rank.key <> component_id.key").select("rank.key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents of which less than a twentieth is benchmark text."""
    rows = _keyed_rows(docs)
    found = find_contamination(rows, spark.read.parquet(f"{tables}/benchmark.parquet"), id_col="key")
    return _without(rows, found.where("contaminated").select("key"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents and return the last one's result."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = save_and_reload(stage(spark, docs, tables), f"{folder}/{number}")
    return docs
