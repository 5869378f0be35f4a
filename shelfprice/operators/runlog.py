"""The run log of scheduled jobs: normalised records and missed weekly runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions import dates, keys

DEFAULT_JOBS = ("weekly_pricing_ols", "weekly_pricing_glm")


def run_log_normalized(dag_runs: DataFrame) -> DataFrame:
    """Records per ``(dt, normalised dag_id)``; job-name variants map to one name."""
    return (dag_runs.groupBy("dt", keys.dag_id_key("dag_id").alias("dag_id"))
            .agg(F.count("*").alias("n_records")))


def missed_runs(spark: SparkSession, dag_runs: DataFrame, start: dt.date | str, end: dt.date | str,
                jobs: Sequence[str] = DEFAULT_JOBS) -> DataFrame:
    """Expected weekly ``(job, date)`` slots with no matching record.

    Expected dates step by 7 days from ``start``, so a record dated ``dt`` can only
    match the slot ``start + 7 * floor((dt - start) / 7)``; matching is an equi-join.
    """
    first = dates.as_date(start)
    slots = [(j, d) for j in jobs for d in dates.weekly_dates(first, end)]
    expected = spark.createDataFrame(slots, "dag_id string, expected_dt date")
    offset = F.datediff(F.col("dt"), F.lit(first))
    slot = F.date_add(F.lit(first), (F.floor(offset / 7) * 7).cast("int"))
    seen = (dag_runs.filter(F.col("dt").isNotNull())
            .select(keys.dag_id_key("dag_id").alias("dag_id"), slot.alias("expected_dt")).distinct())
    return expected.join(seen, ["dag_id", "expected_dt"], "left_anti")
