"""The tutor table of the weekly set-up job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tutor_dedupe(tutor: DataFrame) -> DataFrame:
    """One row per person and speciality, compared trimmed and lower-cased; nulls form their own group."""
    name = F.lower(F.trim(F.col("name")))
    spec = F.lower(F.trim(F.col("speciality")))
    return (tutor.groupBy(name.alias("name"), spec.alias("speciality"))
            .agg(F.min("tutor_id").alias("first_id"), F.count("*").alias("n_rows")))
