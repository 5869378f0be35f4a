"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept. ``run`` applies the stages in
turn and saves every result as Parquet in the session's checkpoint folder, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import decontamination, near_duplicates, packing, repeated_spans, site_quality
from shelfprice.llm.workers import send_package, stored_table
from shelfprice.session import scratch_path


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that their text and site speak against."""
    labels = stored_table(spark, folder, "labels")
    return site_quality.keep_good(docs, labels, F.col("source"), F.col("lang"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every class of near duplicates."""
    send_package(spark)
    return near_duplicates.keep_one_per_class(docs)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 100 bytes or more that already occur earlier."""
    send_package(spark)
    return repeated_spans.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that benchmark passages make up a twentieth of."""
    return decontamination.keep_clean(docs, stored_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    send_package(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-span removal", cut_repeated_spans),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = stored_table(spark, folder, "documents")
    base = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = os.path.join(base, f"stage-{i}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
