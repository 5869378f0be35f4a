"""Data-quality reports over the stored tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.functions import dates, keys, measures
from shelfprice.operators import sales
from shelfprice.schemas import SALES_COLUMNS, TEXT_LIMITS
from shelfprice.session import materialize

PRIMARY_KEYS = {
    "price_history": ["ph_id"],
    "product": ["product_id"],
    "category": ["category_id"],
    "price_prediction_history": ["pph_id"],
    "dag_runs": ["dt", "dag_id"],
    "tutor": ["tutor_id"],
}

# (child table, column, parent table, parent column)
FOREIGN_KEYS = [
    ("price_history", "product_id", "product", "product_id"),
    ("price_prediction_history", "product_id", "product", "product_id"),
    ("product", "category_id", "category", "category_id"),
]


def _key_text(df: DataFrame, cols: Sequence[str]) -> Column:
    parts = []
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        parts.append(F.date_format(F.col(c), "yyyy-MM-dd") if dtype == "date" else F.col(c).cast("string"))
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary-key, foreign-key and text-length violations of every table, one row per offending key."""
    out = []
    for name, pk in PRIMARY_KEYS.items():
        df = tables[name]
        present = F.col(pk[0]).isNotNull()
        for c in pk[1:]:
            present = present & F.col(c).isNotNull()
        dup = (df.filter(present)
               .groupBy(*pk).agg(F.count("*").alias("n")).filter(F.col("n") > 1))
        out.append(dup.select(F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"),
                              _key_text(df, pk).alias("key"), "n"))
    for child, col, parent, pcol in FOREIGN_KEYS:
        values = (tables[child].filter(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("n")))
        known = tables[parent].select(F.col(pcol).alias(col)).filter(F.col(col).isNotNull())
        missing = values.join(known, col, "left_anti")
        out.append(missing.select(F.lit(child).alias("table_name"), F.lit(f"foreign_key:{col}").alias("rule"),
                                  F.col(col).cast("string").alias("key"), "n"))
    for name, limits in TEXT_LIMITS.items():
        df = tables[name]
        pk = PRIMARY_KEYS[name]
        for col, limit in limits.items():
            bad = (df.filter(F.char_length(F.col(col)) > limit)
                   .groupBy(*pk).agg(F.count("*").alias("n")))
            out.append(bad.select(F.lit(name).alias("table_name"), F.lit(f"length:{col}").alias("rule"),
                                  _key_text(df, pk).alias("key"), "n"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result.select("table_name", "rule", "key", F.col("n").cast("bigint"))


def duplicate_sales_report(raw: DataFrame) -> DataFrame:
    """Every line id stored more than once: copies, versions, load times and whether values changed.

    ``changed`` compares every column except ``loaded_at`` with nulls equal to nulls. Nearly all ids occur once, so a line is
    reduced to two hashes of its values before it is shuffled, once; together they have 128 bits.
    """
    others = [F.col(c) for c in SALES_COLUMNS if c not in ("ph_id", "loaded_at")]
    nulls = F.concat(*(c.isNull().cast("int").cast("string") for c in others))  # a hash skips nulls
    rows = raw.select("ph_id", "loaded_at", F.xxhash64(F.lit(1), nulls, *others).alias("_a"), F.xxhash64(F.lit(2), nulls, *others).alias("_b")).repartition("ph_id")
    grouped = rows.groupBy("ph_id", "loaded_at").agg(
        F.count("*").alias("n"), *(f(c).alias(f"{c}_{f.__name__}") for c in ("_a", "_b") for f in (F.min, F.max)))
    found = grouped.groupBy("ph_id").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_versions"), F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
        ((F.min("_a_min") != F.max("_a_max")) | (F.min("_b_min") != F.max("_b_max"))).alias("changed"))
    return found.filter(F.col("n_rows") > 1)


def _priced_lines(raw: DataFrame, *columns: str) -> DataFrame:
    # Read more than once; saving the columns in use spares finding the current versions again.
    return materialize(sales.current_lines(raw).filter(F.col("price").isNotNull() & F.col("product_id").isNotNull())
                       .select("ph_id", "date", "price", "product_id", *columns))


def _implausible_pairs(lines: DataFrame, product: DataFrame, factor: float) -> DataFrame:
    """``(product_id, _price, product_name, usual_price)`` of all implausible prices.

    Lines are first counted per product and price, so a product with very many lines has a row per price only.
    """
    named = (lines.groupBy("product_id", "price").agg(F.count("*").alias("_n"))
             .join(sales.keyed_products(product).select("product_id", sales.PRODUCT_KEY), "product_id"))
    usable = (F.col("price") > 0) & (F.col("price") < float("inf"))
    prices = named.filter(usable).groupBy(sales.PRODUCT_KEY, "price").agg(F.sum("_n").alias("_n"))
    product_ = Window.partitionBy(sales.PRODUCT_KEY)
    ranked = prices.select(sales.PRODUCT_KEY, "price", F.sum("_n").over(product_.orderBy("price")).alias("_upto"),
                           F.sum("_n").over(product_).alias("_all"))
    usual = ranked.filter(F.col("_upto") * 2 >= F.col("_all")).groupBy(sales.PRODUCT_KEY).agg(F.min("price").alias("usual_price"))
    price, typical = F.col("price").cast("double"), F.col("usual_price").cast("double")
    odd = ~usable | (price >= typical * factor) | (price * factor <= typical)
    return (named.join(usual, sales.PRODUCT_KEY, "left").filter(odd)
            .select("product_id", F.col("price").alias("_price"), sales.PRODUCT_KEY, "usual_price"))


def implausible_prices(raw: DataFrame, product: DataFrame, factor: float = 10) -> DataFrame:
    """Current lines whose price is no positive number, or ``factor`` times above or below the product's usual price.

    The usual price is the median of the product's positive prices, the lower one of two. The few implausible pairs of
    product and price pick their lines.
    """
    lines = _priced_lines(raw)
    pairs = _implausible_pairs(lines, product, factor)
    return (lines.join(pairs, (lines["product_id"] == pairs["product_id"]) & (F.col("price") == F.col("_price")))
            .select("ph_id", sales.PRODUCT_KEY, "date", "price", "usual_price"))


def price_change_response(raw: DataFrame, product: DataFrame, factor: float = 10) -> DataFrame:
    """Weekly volume and revenue before and after each change of a product's shelf price.

    A week's price is the one on most of the product's lines, the lowest on ties; it is compared with that of the product's
    latest earlier week with sales. Implausible prices are left out. Lines are added up per product id, week and price before
    anything is joined.
    """
    lines = _priced_lines(raw, "sales_qty_base", "sales_qty")
    pairs = _implausible_pairs(lines, product, factor).select(F.col("product_id").alias("_id"), "_price")
    sums = lines.filter(F.col("date").isNotNull()).groupBy("product_id", "price", dates.week_start("date").alias("week_start")).agg(
        F.count("*").alias("_n"), F.sum(measures.exact_volume()).alias("_volume"), F.sum(measures.exact_revenue()).alias("_revenue"))
    weekly = (sums.join(pairs, (sums["product_id"] == F.col("_id")) & (sums["price"] == F.col("_price")), "left_anti")
              .join(sales.keyed_products(product).select("product_id", sales.PRODUCT_KEY), "product_id")
              .groupBy(sales.PRODUCT_KEY, "week_start", measures.exact_price().alias("price"))
              .agg(F.sum("_n").alias("_n"), F.sum("_volume").alias("_volume"), F.sum("_revenue").alias("_revenue"))
              .groupBy(sales.PRODUCT_KEY, "week_start")
              .agg(F.max_by("price", F.struct("_n", -F.col("price"))).alias("price"),
                   F.coalesce(F.sum("_volume"), F.lit(0)).cast("double").alias("sales_amount"),
                   F.coalesce(F.sum("_revenue"), F.lit(0)).cast("double").alias("revenue")))
    earlier = Window.partitionBy(sales.PRODUCT_KEY).orderBy("week_start")
    values = ["week_start", "price", "sales_amount", "revenue"]
    found = weekly.select(sales.PRODUCT_KEY, *values, *(F.lag(c).over(earlier).alias(f"prev_{c}") for c in values))
    return (found.filter(F.col("price") != F.col("prev_price"))
            .withColumns({c: F.col(c).cast("double") for c in ("price", "prev_price")}))


def sales_null_profile(raw: DataFrame) -> DataFrame:
    """Rows and nulls per column of the raw sales table in one pass (NaN is not null)."""
    cols = list(raw.columns)
    counts = raw.agg(F.count("*").alias("_rows"),
                     *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"_null_{i}") for i, c in enumerate(cols)])
    pairs = ", ".join(f"'{c}', `_null_{i}`" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {pairs}) as (column_name, n_null)", "_rows as n_rows") \
        .select("column_name", F.col("n_rows").cast("bigint"), F.col("n_null").cast("bigint"))


def late_sales_report(spark: SparkSession, current: DataFrame, run_dates: Sequence[dt.date | str]) -> DataFrame:
    """Per run date: window lines, and those loaded only at or after the run's midnight.

    Lines are first counted per ``(date, load day)``; loaded at or after ``as_of
    00:00:00`` is the same as a load day on or after ``as_of``.
    """
    lo, hi = sales.span_of(run_dates)
    per_day = (current.filter((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi)))
               .groupBy("date", F.to_date("loaded_at").alias("_load_day"))
               .agg(F.count("*").alias("_n")))
    runs = sales.by_run(spark, per_day, run_dates)
    agg = runs.groupBy("as_of").agg(F.sum("_n").alias("window_lines"),
                                    F.sum(F.when(F.col("_load_day") >= F.col("as_of"), F.col("_n"))
                                          .otherwise(F.lit(0))).alias("late_lines"))
    listed = spark.createDataFrame([(d,) for d in sorted({dates.as_date(x) for x in run_dates})], "as_of date")
    out = listed.join(agg, "as_of", "left")
    w = F.coalesce(F.col("window_lines"), F.lit(0)).cast("bigint")
    late = F.coalesce(F.col("late_lines"), F.lit(0)).cast("bigint")
    return out.select("as_of", w.alias("window_lines"), late.alias("late_lines"),
                      F.when(w > 0, late / w).alias("late_share"))


def product_name_codes(product: DataFrame) -> DataFrame:
    """Each product's stored name, trimmed key, numeric code and over-length flag."""
    key = keys.name_key("product_name")
    return product.select(
        "product_id", "product_name", key.alias("name_key"), keys.name_code(key).alias("name_code"),
        (F.char_length("product_name") > TEXT_LIMITS["product"]["product_name"]).alias("too_long"))
