"""Sales-line operators: current versions, date ranges, product keys, daily demand.

The fact table arrives with re-delivered copies and corrected re-sends of a line
(same ``ph_id``, later ``loaded_at``). Every job works on *current lines*: the
latest version of each line id. Aggregating jobs sum lines per
``(product_id, date)`` *before* joining products, so a product that holds a large
share of all lines is reduced to one row per day ahead of any join or shuffle by
product name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfprice import schemas
from shelfprice.functions import dates, keys, measures
from shelfprice.operators.joins import join_unique_dimension
from shelfprice.operators.numbering import number_rows
from shelfprice.schemas import SALES_COLUMNS

PRODUCT_KEY = "product_name"


# --------------------------------------------------------------------------- current lines

def current_lines(raw: DataFrame, lo: dt.date | str | None = None,
                  hi: dt.date | str | None = None, hi_inclusive: bool = False) -> DataFrame:
    """The latest version of every line id, optionally only those dated in ``[lo, hi)``.

    A line's current version is its row with the greatest ``loaded_at``; rows equal
    in ``ph_id`` and ``loaded_at`` are identical copies and yield one row.

    Over the whole table this is one shuffle by ``ph_id`` and a ``row_number()``.
    With a date range, only rows in the range are read in full (the filter reaches
    the Parquet scan); the latest load time per line id comes from the rows loaded no
    earlier than the range's first row, since an older load cannot supersede any of
    them. A row in the range is current exactly when its load time is that latest
    one, so a line corrected to another date leaves the range as it should.
    """
    if lo is None and hi is None:
        latest_first = Window.partitionBy("ph_id").orderBy(F.col("loaded_at").desc())
        return (raw.withColumn("_v", F.row_number().over(latest_first))
                .filter(F.col("_v") == 1).drop("_v"))
    rows = raw
    if lo is not None:
        rows = rows.filter(F.col("date") >= F.lit(dates.as_date(lo)))
    if hi is not None:
        hi_lit = F.lit(dates.as_date(hi))
        rows = rows.filter(F.col("date") <= hi_lit if hi_inclusive else F.col("date") < hi_lit)
    first_load = rows.select(F.min("loaded_at")).scalar()
    latest = (raw.filter(F.col("loaded_at") >= first_load).select(F.col("ph_id").alias("_ph"), F.col("loaded_at").alias("_la"))
              .groupBy("_ph").agg(F.max("_la").alias("_la")))
    cur = rows.join(latest, (rows["ph_id"] == latest["_ph"]) & (rows["loaded_at"] == latest["_la"]),
                    "left_semi")
    # Matching rows all carry the latest load time, so copies are equal in both keys;
    # grouping on the join keys reuses the join's partitioning.
    return cur.dropDuplicates(["ph_id", "loaded_at"]).select(*raw.columns)


def sales_window(raw: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Current lines in the 35-day window that ends 57 weeks before ``as_of`` (half-open)."""
    lo, hi = dates.window_bounds(as_of)
    return current_lines(raw, lo, hi)


def sales_between(raw: DataFrame, lo: dt.date | str, hi: dt.date | str) -> DataFrame:
    """Current lines with ``lo <= date <= hi``; empty when ``lo > hi``."""
    return current_lines(raw, lo, hi, hi_inclusive=True)


# --------------------------------------------------------------------------- line level

def line_measures(lines: DataFrame) -> DataFrame:
    """Each line's rounded price, volume and revenue, computed exactly and given as doubles."""
    return lines.select(
        "ph_id", "date", "product_id",
        measures.exact_price().cast("double").alias("price"),
        measures.exact_volume().cast("double").alias("sales_amount"),
        measures.exact_revenue().cast("double").alias("revenue"),
    )


def keyed_products(product: DataFrame) -> DataFrame:
    """Products with a usable key: ``product_id``, trimmed ``product_name``, ``category_id``."""
    return (product
            .select("product_id", keys.name_key("product_name").alias(PRODUCT_KEY), "category_id")
            .filter(F.col(PRODUCT_KEY).isNotNull() & F.col("product_id").isNotNull()))


def sales_with_product(lines: DataFrame, product: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Inner join of lines to products on ``product_id``, with name and category as stored.

    The product table may be as large as the fact table, so it is not broadcast as a
    whole; the few product ids that hold a large share of the lines are joined by
    broadcasting just their product rows (see :mod:`shelfprice.operators.joins`),
    counted on ``raw`` when given (the table ``lines`` comes from).
    """
    prod = product.select("product_id", "product_name", "category_id").filter(
        F.col("product_id").isNotNull())
    return join_unique_dimension(lines, prod, "product_id", hot_from=raw).select(
        *SALES_COLUMNS, "product_name", "category_id")


def product_sales(lines: DataFrame, product: DataFrame, names: Sequence[str],
                  raw: DataFrame | None = None) -> DataFrame:
    """Lines of the products whose key is in ``names`` (names trimmed like keys).

    Hot product ids are counted on ``raw`` when given (the table ``lines`` comes from).
    """
    wanted = sorted({n.strip(keys.WHITE_SPACE) for n in names if n is not None} - {""})
    prod = keyed_products(product).filter(F.col(PRODUCT_KEY).isin(wanted)).select("product_id", PRODUCT_KEY)
    return join_unique_dimension(lines, prod, "product_id", hot_from=raw).select(*SALES_COLUMNS, PRODUCT_KEY)


def unknown_product_sales(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Product ids referenced by lines but absent from ``product``, with line counts and dates.

    Lines are counted per id first, so the anti join only sees one row per id.
    """
    per_id = (lines.filter(F.col("product_id").isNotNull())
              .groupBy("product_id")
              .agg(F.count("*").alias("n_lines"), F.min("date").alias("first_date"),
                   F.max("date").alias("last_date")))
    known = product.select("product_id").filter(F.col("product_id").isNotNull())
    return per_id.join(known, "product_id", "left_anti")


# --------------------------------------------------------------------------- per product and day

def daily_sums(lines: DataFrame) -> DataFrame:
    """Exact sums per ``(product_id, date)``, in a form that can be added up and subtracted (``schemas.DAILY_SUMS``)."""
    sums = (lines.filter(F.col("date").isNotNull() & F.col("product_id").isNotNull())
            .select("product_id", "date", measures.exact_volume().alias("volume"), measures.exact_revenue().alias("revenue"))
            .groupBy("product_id", "date")
            .agg(F.count("*").alias("n_lines"),
                 F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"), F.count("volume").alias("n_volumes"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"), F.count("revenue").alias("n_revenues")))
    return sums.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DAILY_SUMS.fields))


_SUMMED = ("n_lines", "volume", "n_volumes", "revenue", "n_revenues")


def negated(sums: DataFrame) -> DataFrame:
    """Daily sums to take away from others."""
    return sums.select("product_id", "date", *((-F.col(c)).alias(c) for c in _SUMMED))


def added_up(sums: DataFrame) -> DataFrame:
    """One row per ``(product_id, date)`` from several; days that no line is left of disappear."""
    total = sums.groupBy("product_id", "date").agg(*(F.sum(c).alias(c) for c in _SUMMED)).filter(F.col("n_lines") != 0)
    return total.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DAILY_SUMS.fields))


def sums_between(sales: DataFrame, lo: dt.date | None = None, hi: dt.date | None = None) -> DataFrame:
    """Daily sums dated in ``[lo, hi)``, from raw sales lines or from stored daily sums."""
    if "n_volumes" not in sales.columns:
        return daily_sums(current_lines(sales, lo, hi))
    for bound, holds in ((lo, F.col("date") >= F.lit(lo)), (hi, F.col("date") < F.lit(hi))):
        sales = sales if bound is None else sales.filter(holds)
    return sales


def totals_by_name(sums: DataFrame, product: DataFrame) -> DataFrame:
    """Daily totals per product name, from daily sums per product id."""
    value = lambda name, count: F.when(F.col(count) > 0, F.col(name))
    prod = keyed_products(product).select("product_id", PRODUCT_KEY)
    return (sums.join(prod, "product_id", "inner")
            .groupBy(PRODUCT_KEY, "date")
            .agg(F.sum("n_lines").alias("n_lines"), F.sum(value("volume", "n_volumes")).alias("volume"),
                 F.sum(value("revenue", "n_revenues")).alias("revenue")))


def daily_totals(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Per ``(product_name, date)``: line count and exact volume and revenue sums.

    Every day with a line of a keyed product is present, including days whose volume
    is not positive; ``daily_demand`` drops those.
    """
    return totals_by_name(daily_sums(lines), product)


def exact_daily_price(revenue: Column, volume: Column) -> Column:
    """``revenue / volume`` divided as decimals (16 decimal places), then made a double.

    Dividing the two doubles instead can leave days with the same true price one
    unit in the last place apart, which would make a constant price look varying
    and give a least-squares slope of pure noise. Sums too large for the exact
    quotient fall back to double division.
    """
    exact = F.try_divide(revenue.try_cast("decimal(24,5)"), volume.try_cast("decimal(20,3)")).cast("double")
    return F.coalesce(exact, F.try_divide(revenue.cast("double"), volume.cast("double")))


def demand_from_totals(totals: DataFrame) -> DataFrame:
    """Daily demand rows from daily totals: positive volume and a price only."""
    out = totals.select(
        *[c for c in totals.columns if c not in ("n_lines", "volume", "revenue")],
        F.col("revenue").cast("double").alias("revenue"),
        F.col("volume").cast("double").alias("sales_amount"),
        exact_daily_price(F.col("revenue"), F.col("volume")).alias("price"),
    )
    return out.filter((F.col("sales_amount") > 0) & F.col("price").isNotNull())


def daily_demand(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Each product's daily revenue, volume and volume-weighted price.

    ``price = sum(revenue) / sum(volume)``; a line without a price adds volume but
    no revenue. Days with no positive volume or no price are absent, not zero.
    """
    return demand_from_totals(daily_totals(lines, product)).select(
        PRODUCT_KEY, "date", "revenue", "sales_amount", "price")


def price_range(daily: DataFrame, keys_: Sequence[str] = (PRODUCT_KEY,)) -> DataFrame:
    """Lowest and highest daily price and the number of days, per product."""
    return daily.groupBy(*keys_).agg(F.min("price").alias("lo"), F.max("price").alias("hi"),
                                     F.count("*").cast("int").alias("n_days"))


# --------------------------------------------------------------------------- counts and ranking

def line_counts(totals: DataFrame, keys_: Sequence[str] = (PRODUCT_KEY,)) -> DataFrame:
    """Lines per product from daily totals (lines, not units; every line counts)."""
    return totals.groupBy(*keys_).agg(F.sum("n_lines").alias("n_lines"))


def product_line_counts(window_lines: DataFrame, product: DataFrame) -> DataFrame:
    """Lines per product key among the given (window) lines."""
    return line_counts(daily_totals(window_lines, product))


def top_products(counts: DataFrame, k: int | None = 3, group_keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` products with most lines per group, ties by name in code-point order.

    ``k=None`` keeps every product. With group keys the ranking is a windowed
    ``row_number() <= k``, which Spark turns into a per-partition limit ahead of the
    shuffle; without keys it is a single top-k (no global sort), or a numbering over all tasks.
    """
    order = [F.col("n_lines").desc(), F.col(PRODUCT_KEY).asc()]
    if group_keys:
        w = Window.partitionBy(*group_keys).orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(w))
        return ranked.filter(F.col("rank") <= k) if k is not None else ranked
    if k is None:
        return number_rows(counts, order, 0, "rank")
    return counts.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# --------------------------------------------------------------------------- several run dates

def run_days(spark: SparkSession, run_dates: Sequence[dt.date | str], lag_weeks: int = dates.LAG_WEEKS,
             span_weeks: int = dates.SPAN_WEEKS) -> DataFrame:
    """``(as_of, date)`` for every day in every run date's window: 35 rows per run date."""
    rows = []
    for r in sorted({dates.as_date(d) for d in run_dates}):
        lo, hi = dates.window_bounds(r, lag_weeks, span_weeks)
        rows.extend((r, lo + dt.timedelta(days=i)) for i in range((hi - lo).days))
    schema = T.StructType([T.StructField("as_of", T.DateType()), T.StructField("date", T.DateType())])
    return spark.createDataFrame(rows, schema)


def span_of(run_dates: Sequence[dt.date | str], lag_weeks: int = dates.LAG_WEEKS,
            span_weeks: int = dates.SPAN_WEEKS) -> tuple[dt.date, dt.date]:
    """The smallest ``[lo, hi)`` that covers the windows of all run dates."""
    bounds = [dates.window_bounds(d, lag_weeks, span_weeks) for d in run_dates]
    return min(b[0] for b in bounds), max(b[1] for b in bounds)


def by_run(spark: SparkSession, df: DataFrame, run_dates: Sequence[dt.date | str],
           lag_weeks: int = dates.LAG_WEEKS, span_weeks: int = dates.SPAN_WEEKS) -> DataFrame:
    """Attach ``as_of`` to per-day rows, once for every run whose window holds the day.

    The run-day table has 35 rows per requested run date, a size fixed by the
    caller's list, so it is broadcast for an equi-join on the date.
    """
    days = run_days(spark, run_dates, lag_weeks, span_weeks)
    return df.join(F.broadcast(days), "date", "inner")
