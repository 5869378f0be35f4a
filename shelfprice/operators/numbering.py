"""Consecutive keys for new rows, assigned without gathering rows in one task.

The rows are range-partitioned and sorted by the ordering columns and saved with a
reliable checkpoint, so partition contents are fixed. Each partition's row count
(one number per partition) gives its starting offset; a row's key is the offset
plus its position within the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.session import materialize

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_by: Sequence[Column | str], start: Column | int = 0, name: str = "r") -> DataFrame:
    """Add ``name = start + 1, start + 2, ...`` following ``order_by`` (which must be a total order)."""
    base = start if isinstance(start, Column) else F.lit(int(start))
    ordered = (df.orderBy(*order_by)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           .bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    fixed = materialize(ordered)
    sizes = fixed.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"))
    # One row per partition of ``fixed``: its size is the partition count.
    numbered = fixed.join(F.broadcast(offsets), "_part", "inner")
    key = base + F.coalesce(F.col("_before"), F.lit(0)) + F.col("_pos") + 1
    return numbered.withColumn(name, key.cast("bigint")).drop("_part", "_pos", "_before")
