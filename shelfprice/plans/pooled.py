"""Demand lines for every product sold, by learning price elasticity across products.

Most products sell on too few days, at too few prices, for a demand line of their own: it is missing, or rises with the price.
Relative to their own means, though, products answer to price changes in much the same way. Each run therefore estimates one
elasticity from all its products, and a product departs from it as far as its own days speak for that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.demand import let, optimal_price
from shelfprice.plans import pricing
from shelfprice.session import materialize

#: Prices this many times above or below the product's median are taken for errors.
OUTLIER = 3.0
#: How much own evidence weighs as much as the elasticity of all products: expected volume times the relative spread of prices.
PRIOR_WEIGHT = 5.0
#: Elasticities outside these bounds would lead far away from any price charged so far.
LOWEST, HIGHEST = 0.5, 5.0


def _evidence(points: Column) -> Column:
    """Mean price and volume of a product's plausible days, its evidence on elasticity and what this comes to."""
    prices = F.array_sort(F.transform(points, lambda p: p["x"]))
    median = F.try_element_at(prices, F.ceil(F.size(points) / 2).cast("int"))
    total = lambda days, value: F.aggregate(days, F.lit(0.0), lambda acc, p: acc + value(p))

    def with_days(days: Column) -> Column:
        n = F.size(days)
        return let(F.struct((total(days, lambda p: p["x"]) / n).alias("x"), (total(days, lambda p: p["y"]) / n).alias("y")), lambda m: F.struct(
            m["x"].alias("price"), m["y"].alias("volume"),
            total(days, lambda p: m["y"] * (p["x"] / m["x"] - 1) * (p["x"] / m["x"] - 1)).alias("spread"),
            total(days, lambda p: -(p["x"] / m["x"] - 1) * (p["y"] - m["y"])).alias("response")))

    return let(median, lambda mid: let(F.filter(points, lambda p: (p["x"] <= mid * OUTLIER) & (p["x"] * OUTLIER >= mid)), with_days))


def pooled_demand_prices(spark: SparkSession, raw: DataFrame, product: DataFrame, run_dates: Sequence[dt.date | str]) -> DataFrame:
    """A falling demand line and its best price for every product with a priced day in a run's window.

    Returns ``(as_of, product_name, n_days, slope, intercept, price)``. Each run learns from its own window alone.
    """
    rows = pricing.product_rows(spark, raw, product, run_dates)
    priced = F.filter("pts", lambda p: p["x"] > 0)
    rows = materialize(rows.where(F.size(priced) > 0).select(*pricing.RUN_KEYS, F.size("pts").alias("n_days"), _evidence(priced).alias("own")))

    bounded = lambda e: F.greatest(F.lit(LOWEST), F.least(F.lit(HIGHEST), e))
    # One row per run date. Without any price change to learn from, revenue is taken to be at its best.
    common = rows.groupBy("as_of").agg(bounded(F.coalesce(F.try_divide(F.sum("own.response"), F.sum("own.spread")), F.lit(1.0))).alias("common"))
    elasticity = bounded((F.col("own.response") + F.col("common") * PRIOR_WEIGHT) / (F.col("own.spread") + PRIOR_WEIGHT))
    lines = rows.join(F.broadcast(common), "as_of").select(
        *pricing.RUN_KEYS, "n_days", (-F.col("own.volume") * elasticity / F.col("own.price")).alias("slope"),
        (F.col("own.volume") * (elasticity + 1)).alias("intercept"))
    return lines.withColumn("price", optimal_price(F.col("slope"), F.col("intercept")))
