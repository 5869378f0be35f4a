"""Declared schemas of the stored tables.

Readers always pass these schemas instead of inferring types, so that a file
written with a narrower or wider type fails loudly or is cast predictably.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_HISTORY = T.StructType(
    [
        T.StructField("ph_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.FloatType()),
        T.StructField("sales_qty_base", T.FloatType()),
        T.StructField("sales_qty", T.IntegerType()),
        T.StructField("store_location_id", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("store_location_geo_clust", T.IntegerType()),
        T.StructField("product_cluster_id", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.IntegerType()),
    ]
)

CATEGORY = T.StructType(
    [
        T.StructField("category_id", T.IntegerType()),
        T.StructField("parent", T.StringType()),
        T.StructField("child", T.StringType()),
    ]
)

PRICE_PREDICTION_HISTORY = T.StructType(
    [
        T.StructField("pph_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.FloatType()),
        T.StructField("product_id", T.LongType()),
    ]
)

DAG_RUNS = T.StructType(
    [
        T.StructField("dt", T.DateType()),
        T.StructField("dag_id", T.StringType()),
    ]
)

TUTOR = T.StructType(
    [
        T.StructField("tutor_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("speciality", T.StringType()),
    ]
)

TABLES = {
    "price_history": PRICE_HISTORY,
    "product": PRODUCT,
    "category": CATEGORY,
    "price_prediction_history": PRICE_PREDICTION_HISTORY,
    "dag_runs": DAG_RUNS,
    "tutor": TUTOR,
}

SALES_COLUMNS = [f.name for f in PRICE_HISTORY.fields]

# Arrived sales lines that a stream has saved and not merged yet, by batch.
WAITING_LINES = T.StructType(PRICE_HISTORY.fields + [T.StructField("batch", T.LongType())])

# Quarantined sales lines: the sales columns plus why the line was held back.
QUARANTINE = T.StructType(PRICE_HISTORY.fields + [T.StructField("reason", T.StringType())])

# Daily demand per product and day, and the weekly best sellers, as stored by the streaming jobs.
DAILY_DEMAND = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("sales_amount", T.DoubleType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# Dates that a planned update of stored lines changes, and whether lines leave them.
PLANNED_DATES = T.StructType(
    [
        T.StructField("batch", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("rewritten", T.BooleanType()),
    ]
)

# The dates that each line id was ever stored under, by range of ids.
LINE_PLACES = T.StructType(
    [
        T.StructField("ph_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("id_range", T.LongType()),
    ]
)

# Exact sums per product id and day. The two counts tell a sum of nothing but nulls from zero.
DAILY_SUMS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("volume", T.DecimalType(38, 3)),
        T.StructField("n_volumes", T.LongType()),
        T.StructField("revenue", T.DecimalType(38, 5)),
        T.StructField("n_revenues", T.LongType()),
    ]
)

WEEKLY_TOP = T.StructType(
    [
        T.StructField("week_start", T.DateType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("n_lines", T.LongType()),
    ]
)

# Result schema shared by every pricing job (one row per product).
PRICE_RESULT = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("next_price", T.DoubleType()),
        T.StructField("is_valid", T.BooleanType()),
        T.StructField("n_days", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Text-length limits declared by the relational schema, in characters.
TEXT_LIMITS = {
    "product": {"product_name": 20},
    "category": {"parent": 10, "child": 10},
    "tutor": {"name": 20, "speciality": 20},
}
