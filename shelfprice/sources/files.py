"""File-based sources and sinks: the category CSV and date-partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice import schemas


def load_category_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the category tree from a headed CSV with the declared schema; the text ``NULL`` is null.

    Codes stay text, so leading zeros survive.
    """
    return (spark.read.schema(schemas.CATEGORY)
            .option("header", "true")
            .option("nullValue", "NULL")
            .option("mode", "FAILFAST")
            .csv(path))


def read_parquet_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A Parquet table read with its declared schema, or ``None`` when nothing is stored there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_parquet_or_none`, with an empty table of the schema for a missing path."""
    df = read_parquet_or_none(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Has a write to this folder ever been completed, as its marker file tells?"""
    try:
        spark.read.text(f"{path}/_SUCCESS")
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise


def _shuffle_tasks(spark: SparkSession) -> int | None:
    """The session's shuffle partition count, when it is a plain number."""
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return None


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by ``keys`` to as many tasks as the session shuffles with, for rows of few bytes that each take long.

    The count is explicit because adaptive execution sizes tasks by bytes and would put them all into one.
    """
    tasks = _shuffle_tasks(df.sparkSession)
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def _balanced(df: DataFrame, partition_by: str) -> DataFrame:
    # Range-partition on the partition column, then a hash of the whole row: each task
    # writes a contiguous run of partitions (few open files, few files per partition)
    # and a partition holding a large share of the rows is split across several tasks.
    # The task count is explicit so adaptive execution does not coalesce a small write
    # into one task that creates every partition directory in turn.
    keys = [F.col(partition_by), F.xxhash64(*[F.col(c) for c in df.columns])]
    tasks = _shuffle_tasks(df.sparkSession)
    ranged = df.repartitionByRange(tasks, *keys) if tasks else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str, replaced: DataFrame | None = None) -> None:
    """Replace the partitions present in ``df``, and empty those that only ``replaced`` names.

    ``replaced`` has a ``partition_by`` column; of its values, those without a row in ``df`` lose their stored
    rows. Other partitions stay untouched. Both inputs are read more than once.
    """
    (_balanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))
    if replaced is None:
        return
    key = F.col(partition_by)
    written = df.select(key.alias("_written")).distinct()
    stale = replaced.select(key).distinct().join(written, key.eqNullSafe(F.col("_written")), "left_anti")
    stored = df.sparkSession.read.schema(df.schema).parquet(path).select(key.alias("_stored")).distinct()
    # At most one value per partition of the table; each is a folder that gets an empty file set.
    empty_partitions(df, path, partition_by, [r[0] for r in stale.join(stored, key.eqNullSafe(F.col("_stored")), "left_semi").collect()])


def empty_partitions(df: DataFrame, path: str, partition_by: str, values: Iterable) -> None:
    """Leave no rows in these partitions of a table with the columns of ``df``."""
    for value in values:
        folder = f"{partition_by}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        df.drop(partition_by).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def append_partitioned(df: DataFrame, path: str, partition_by: str) -> None:
    """Append rows to a partitioned Parquet table."""
    _balanced(df, partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
