"""Per-product distribution summaries: price percentiles and distinct stores per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions import dates
from shelfprice.operators.sales import PRODUCT_KEY, keyed_products

SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def approx_price_quantiles(lines: DataFrame, product: DataFrame) -> DataFrame:
    """The 10th, 50th and 90th percentiles of each product's line prices.

    Each is the lowest price that at least this share of the lines does not exceed. Lines are
    first counted per product id and price, so the product join and the running counts
    see each price once, however many lines a product has.
    """
    counts = (lines.filter(F.col("price").isNotNull() & F.col("product_id").isNotNull())
              .groupBy("product_id", F.col("price").cast("double").alias("price")).agg(F.count("*").alias("_n")))
    named = (counts.join(keyed_products(product).select("product_id", PRODUCT_KEY), "product_id")
             .groupBy(PRODUCT_KEY, "price").agg(F.sum("_n").alias("_n")))
    upward = Window.partitionBy(PRODUCT_KEY).orderBy("price")
    ranked = named.select(PRODUCT_KEY, "price", "_n", F.sum("_n").over(upward).alias("_upto"),
                          F.sum("_n").over(Window.partitionBy(PRODUCT_KEY)).alias("_all"))
    return ranked.groupBy(PRODUCT_KEY).agg(F.sum("_n").alias("n_lines"), *(
        F.min(F.when(F.col("_upto") >= F.ceil(F.col("_all") * share), F.col("price"))).alias(name)
        for name, share in SHARES.items()))


def approx_distinct_stores(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Lines and distinct stores per product and sales week (Monday start).

    The store count is computed exactly by first reducing lines to distinct
    ``(product_id, week, store)`` triples: a product-week has few stores, so the
    triples are far fewer than the lines and much cheaper to shuffle than a dense
    distinct-count sketch per group.
    """
    triples = (lines.filter(F.col("date").isNotNull() & F.col("store_location_id").isNotNull()
                            & F.col("product_id").isNotNull())
               .groupBy("product_id", dates.week_start("date").alias("week_start"), "store_location_id")
               .agg(F.count("*").alias("_n")))
    named = (triples.join(keyed_products(product).select("product_id", PRODUCT_KEY), "product_id", "inner")
             .groupBy(PRODUCT_KEY, "week_start", "store_location_id").agg(F.sum("_n").alias("_n")))
    return (named.groupBy(PRODUCT_KEY, "week_start")
            .agg(F.sum("_n").cast("bigint").alias("n_lines"), F.count("*").cast("bigint").alias("n_stores")))
