"""A salted join of a large fact table to a large dimension when a few keys hold many fact rows.

Keys that hold at least ``hot_share`` of the fact rows are *hot*; there can be at
most ``1 / hot_share`` of them. A hot key with ``n`` fact rows is given
``ceil(n / rows_per_task)`` salts: its fact rows take a salt from a hash of the
whole row (deterministic, so a retried task sends every row to the same place),
and its single dimension row is repeated once per salt. The join on
``(key, salt)`` then spreads a hot key over many tasks, while the fact table is
read and shuffled once, as in a plain join. Finding the hot keys costs one
partially aggregated count per key, which may be taken on a cheaper table with the
same key distribution; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.00001
# Rows without a key match nothing, so any number of salts spreads them.
NULL_SALTS = 10_000
ROWS_PER_TASK = 10_000_000


def hot_keys(facts: DataFrame, key: str, hot_share: float = HOT_SHARE,
             rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``(key, _salts)`` for keys holding at least ``hot_share`` of the rows (at most ``1 / hot_share``)."""
    total = facts.select(F.count("*")).scalar()
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    return counts.filter(F.col("_n") >= total * F.lit(hot_share)).select(
        key, F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_task))).cast("int").alias("_salts"))


def join_unique_dimension(facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner",
                          hot_share: float = HOT_SHARE, hot_from: DataFrame | None = None,
                          rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``facts.join(dimension, key, how)`` for a dimension with at most one row per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result has the
    same rows as the plain join whichever keys are taken as hot, so the hot keys may
    be counted on ``hot_from`` (such as the raw lines ``facts`` is derived from,
    scanned for one column) instead of ``facts``.
    """
    source = facts if hot_from is None else hot_from
    # At most 1 / hot_share rows.
    hot = F.broadcast(hot_keys(source, key, hot_share, rows_per_task))
    row_hash = F.xxhash64(*[F.col(c) for c in facts.columns])
    salted_facts = (facts.join(hot, key, "left")
                    .withColumn("_salt", F.when(F.col(key).isNull(), F.pmod(row_hash, F.lit(NULL_SALTS)).cast("int"))
                                .when(F.col("_salts").isNull(), F.lit(0))
                                .otherwise(F.pmod(row_hash, F.col("_salts")).cast("int")))
                    .drop("_salts"))
    salted_dim = (dimension.join(hot, key, "left")
                  .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
                  .drop("_salts"))
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")
