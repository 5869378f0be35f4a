"""Readers for the stored tables, always with the declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfprice import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several stored tables from one folder, in the order named."""
    return [read_table(spark, folder, n) for n in names]
