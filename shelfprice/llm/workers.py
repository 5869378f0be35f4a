"""This package's code on the Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import shelfprice
from shelfprice.session import scratch_path

_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Let Spark hand this package to its workers, once per application, so that none needs an installation."""
    context = spark.sparkContext
    if context.applicationId not in _sent:
        root = os.path.dirname(os.path.dirname(os.path.abspath(shelfprice.__file__)))
        target = os.path.join(tempfile.mkdtemp(prefix="shelfprice-code-"), "shelfprice")
        context.addPyFile(shutil.make_archive(target, "zip", root, "shelfprice"))
        _sent.add(context.applicationId)


def stored_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table, read by tasks that can import this package."""
    send_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, so the next step of a large job has the disk for itself.

    Spark does so once the JVM has collected their owners, which it may otherwise put off for long.
    """
    spark.sparkContext._jvm.System.gc()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table, compressed, to the shared scratch folder and read it back."""
    release_shuffles(df.sparkSession)
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shielded(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """The documents with neutral names for all columns but ``doc_id`` and ``text``, and a function that restores them.

    A job can then add columns of its own, whatever the table's are called.
    """
    names = docs.columns
    neutral = [name if name in ("doc_id", "text") else f"_extra_{i}" for i, name in enumerate(names)]
    return docs.toDF(*neutral), lambda out: out.select(*neutral).toDF(*names)
