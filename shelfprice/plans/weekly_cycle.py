"""The whole weekly run: take in new sales lines, price every product, save the prices, deliver the price list.

The run keeps its own store: current lines by date, lines of unknown products, daily sums per product, and a log of
finished runs. Each step can be repeated. A run that stopped anywhere is simply started again: it first completes the
writes that were under way, finds everything stored already, and replaces the prices and the list of its date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice import schemas
from shelfprice.functions import dates
from shelfprice.operators import sales
from shelfprice.plans import pricing, storage
from shelfprice.plans.line_store import Journal
from shelfprice.session import materialize
from shelfprice.sources.files import read_parquet_or_empty, read_parquet_or_none

JOB = "weekly_price_cycle"


def _midnight(day: dt.date) -> Column:
    return F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")


def take_in_lines(spark: SparkSession, lines: DataFrame, product: DataFrame, store: str) -> None:
    """Merge lines into the store, with those held back earlier whose product is known by now."""
    known = product.select("product_id").filter(F.col("product_id").isNotNull())
    unfinished = True
    while unfinished:
        journals = tuple(Journal(spark, f"{store}/planned/{table}") for table in ("lines", "quarantine"))
        unfinished = any(journal.repeated for journal in journals)  # completed now, then the lines' own turn comes
        held = storage.read_quarantine(spark, f"{store}/quarantine").join(known, "product_id", "left_semi")
        batch = materialize(lines.select(*schemas.SALES_COLUMNS).unionByName(held.select(*schemas.SALES_COLUMNS)))
        storage.ingest_lines(spark, batch, product, f"{store}/lines", f"{store}/quarantine", journals, f"{store}/daily_sums")
        for journal in journals:
            journal.close()


def price_list(prices: DataFrame, product: DataFrame) -> DataFrame:
    """``(product_id, product_name, date, price)``: the valid prices for every product that goes by the priced name."""
    valid = prices.filter(F.col("is_valid") & F.col("price").isNotNull()).select(sales.PRODUCT_KEY, "date", "price")
    return (sales.keyed_products(product).join(valid, sales.PRODUCT_KEY)
            .select("product_id", sales.PRODUCT_KEY, "date", "price"))


def weekly_price_cycle(spark: SparkSession, files: str, product: DataFrame, as_of: dt.date | str, store: str,
                       prediction_path: str, delivery_path: str) -> DataFrame:
    """Run one week and return the delivered price list.

    ``files`` holds the arriving sales lines. The run knows those loaded before midnight of ``as_of``, and reads the ones that
    the last finished run could not know. A run for a week before the last finished one leaves the store alone and works from
    the files. The list goes to ``delivery_path`` as CSV, in a folder per run date.
    """
    day = dates.as_date(as_of)
    lines = spark.read.schema(schemas.PRICE_HISTORY).parquet(files).filter(F.col("loaded_at") < _midnight(day))
    log = read_parquet_or_none(spark, f"{store}/runs", schemas.DAG_RUNS)
    last = None if log is None else log.agg(F.max("dt")).first()[0]
    if last and day < last:
        sums = sales.daily_sums(sales.current_lines(lines))
    else:
        take_in_lines(spark, lines.filter(F.col("loaded_at") >= _midnight(last)) if last else lines, product, store)
        sums = read_parquet_or_empty(spark, f"{store}/daily_sums", schemas.DAILY_SUMS)
    prices = materialize(pricing.catalogue_prices(spark, sums, product, day))
    storage.write_predictions(spark, prices, prediction_path, day, "replace")
    delivered = price_list(prices, product)
    (delivered.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{delivery_path}/date={day}"))
    storage.run_log_record(spark, f"{store}/runs", day, JOB)
    return delivered
