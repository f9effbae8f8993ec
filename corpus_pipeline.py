"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the same columns; the last returns the packing plan. ``run`` writes each
stage's documents as Parquet to the shared checkpoint folder and reads them again, so a
lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schoolyard.llm import credentials, decontaminate, jaccard, language_id, packing


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def recognised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language. The model is fitted on their own labels."""
    return language_id.keep_known(docs, language_id.fit(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return jaccard.one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that are mostly such passages."""
    return _with_length(decontaminate.remove_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def redacted(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials."""
    return _with_length(credentials.redact_secrets(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return packing.pack(docs)


#: Text that travels to a Python worker at once. Workers live on through all stages, and each
#: holds a batch several times over while it works on it.
BATCH_BYTES = 8 << 20


def _in_small_batches(stage: Callable) -> Callable:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
        return stage(spark, docs, folder)

    return run_stage


STAGES = [
    ("language_id", _in_small_batches(recognised)),
    ("near_duplicates", _in_small_batches(one_of_each)),
    ("decontamination", _in_small_batches(decontaminated)),
    ("secrets", _in_small_batches(redacted)),
    ("packing", _in_small_batches(packed)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packing plan."""
    shared = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{shared}/{name}")
        docs = spark.read.parquet(f"{shared}/{name}")
    return docs
