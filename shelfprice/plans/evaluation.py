"""What the recommended prices and the models behind them are worth."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions import dates
from shelfprice.operators import demand, repricing, sales
from shelfprice.plans import pricing
from shelfprice.session import materialize
from shelfprice.sources.files import spread

#: The week from the run date on, as (lag, span) in weeks before it.
TEST_WEEK = (-1, 1)


def demand_model_backtest(spark: SparkSession, raw: DataFrame, product: DataFrame, run_dates: Sequence[dt.date | str],
                          seed: int = 0) -> DataFrame:
    """Both demand models of every run, held against the week that the run prices.

    One row per run date, product and model (``ols``, ``poisson``) with a fit and at least one day of demand in the week.
    All run dates are fitted and tested in one pass; each product's week is an array of at most seven days.
    """
    spans = [sales.span_of(run_dates, *window) for window in ((dates.LAG_WEEKS, dates.SPAN_WEEKS), TEST_WEEK)]
    # The windows and the weeks after them are taken from one pass over the lines.
    sums = materialize(sales.sums_between(raw, min(lo for lo, _ in spans), max(hi for _, hi in spans)))
    week = sales.demand_from_totals(pricing.run_totals(spark, sums, product, run_dates, TEST_WEEK))
    week = week.groupBy(*pricing.RUN_KEYS).agg(F.array_sort(F.collect_list(F.struct("date", "price", "sales_amount"))).alias("week"))
    # What cannot be fitted by least squares has too few training days or prices as well.
    rows = pricing.product_rows(spark, sums, product, run_dates, seed).where(demand.ols_fittable()).join(week, list(pricing.RUN_KEYS))

    line = lambda fit: demand.let(fit, lambda f: F.struct(f["slope"].alias("slope"), f["intercept"].alias("intercept")))
    prices = F.transform("train", lambda p: p["x"])
    trainable = (F.size("train") >= 3) & F.coalesce(F.array_min(prices) < F.array_max(prices), F.lit(False))
    # Exploded where they are fitted: for a column of its own Spark adds a filter on its size, and fits everything twice.
    # Not dealt in the order that the rows are grouped by, which Spark would take for a repetition and leave out.
    fits = spread(rows, *reversed(pricing.RUN_KEYS)).select(*pricing.RUN_KEYS, "week", F.explode(F.map_from_arrays(
        F.array(F.lit("ols"), F.lit("poisson")),
        F.array(line(demand.ols_struct()), F.when(trainable, line(demand.poisson_columns(F.col("train"))))))).alias("model", "fit"))
    fits = fits.where("fit is not null")

    predicted = lambda d: F.col("fit.intercept") + F.col("fit.slope") * d["price"]
    mean = lambda value: F.aggregate("week", F.lit(0.0), lambda total, d: total + value(d)) / F.size("week")
    return fits.select(
        *pricing.RUN_KEYS, "model", F.size("week").alias("n_test"), mean(lambda d: d["sales_amount"]).alias("mean_volume"),
        mean(predicted).alias("mean_predicted"), mean(lambda d: F.abs(d["sales_amount"] - predicted(d))).alias("mae"))


def _volume(fit: Column, price: Column) -> Column:
    """Expected volume at a price; zero where only rounding is left of it."""
    slope, intercept = fit["slope"] * price, fit["intercept"]
    rounding = (F.abs(slope) + F.abs(intercept)) * demand.ZERO_SLOPE_TOL
    return F.when(F.abs(intercept + slope) <= rounding, 0.0).otherwise(intercept + slope)


def last_prices(raw: DataFrame, product: DataFrame, before: dt.date) -> DataFrame:
    """Each product's latest day with demand before a date, and that day's price, however long ago.

    A running maximum per product, so the history is never sorted.
    """
    past = sales.sums_between(raw, None, before)
    days = sales.demand_from_totals(sales.totals_by_name(past, product))
    return days.groupBy(sales.PRODUCT_KEY).agg(F.max("date").alias("last_date"), F.max_by("price", "date").alias("last_price"))


def price_change_impact(spark: SparkSession, raw: DataFrame, product: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Expected daily volume and revenue at the recommended price against those at the price last charged.

    One row per product with a least-squares fit. ``is_valid`` asks for a valid recommendation and for demand at both prices.
    """
    day = dates.as_date(as_of)
    rows = pricing.product_rows(spark, raw, product, [day]).where(demand.ols_fittable())
    rows = rows.select(sales.PRODUCT_KEY, demand.let(demand.ols_struct(), lambda f: F.struct(
        f["slope"].alias("slope"), f["intercept"].alias("intercept"),
        repricing.outcome(F.col("days"), demand.grid_from(f)).alias("run"))).alias("fit"))
    rows = rows.join(last_prices(raw, product, day), sales.PRODUCT_KEY)
    last, price = F.col("last_price"), F.col("fit.run.price")
    rows = rows.select("*", price.alias("price"), _volume(F.col("fit"), last).alias("last_volume"), _volume(F.col("fit"), price).alias("volume"))
    valid = F.col("fit.run.is_valid") & (F.col("last_volume") > 0) & (F.col("volume") > 0)
    return rows.select(sales.PRODUCT_KEY, "last_date", "last_price", "price", "last_volume", "volume",
                       (last * F.col("last_volume")).alias("last_revenue"), (F.col("price") * F.col("volume")).alias("revenue"),
                       F.coalesce(valid, F.lit(False)).alias("is_valid"))
