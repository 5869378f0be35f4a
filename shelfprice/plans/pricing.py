"""Pricing jobs: best sellers or the whole catalogue, one run date or many in one plan.

The plan is the same for every variant:

1. Read the current lines dated inside the union of the requested windows
   (the date filter reaches the Parquet scan).
2. Sum lines, volume and revenue per ``(product_id, date)``; join products;
   sum again per ``(product_name, date)``. A hot product is one row per day here.
3. Attach ``as_of`` to each day once per run whose window holds it (a broadcast
   equi-join with the caller's run-day table).
4. Rank by lines per run, fit per ``(as_of, product)``, build the 20-line grid
   and fold the days into the price path, all as grouped expressions.

The number of products never changes the number of passes over the data, and no
step loops over products on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfprice.functions import dates
from shelfprice.operators import demand, repricing, sales
from shelfprice.plans.storage import write_predictions
from shelfprice.session import materialize
from shelfprice.sources.files import overwrite_partitions, spread

RUN_KEYS = ("as_of", sales.PRODUCT_KEY)
RESULT_COLUMNS = ["product_name", "date", "price", "next_price", "is_valid", "n_days", "reason"]


def run_totals(spark: SparkSession, raw: DataFrame, product: DataFrame,
               run_dates: Sequence[dt.date | str], window: tuple[int, int] | None = None, current: bool = False,
               sold: DataFrame | None = None) -> DataFrame:
    """Daily totals ``(as_of, product_name, date, n_lines, volume, revenue)`` for each run's window.

    ``window`` is ``(lag_weeks, span_weeks)``, by default 57 and 5. ``raw`` holds sales lines, or daily sums as the clean
    sales table keeps them, of which only the windows' dates are read. With ``current`` the lines are already current (a clean
    table), so only the date range is applied. ``sold`` (``as_of``, ``product_name``) leaves the other products of a run out.
    """
    lag, span = window or (dates.LAG_WEEKS, dates.SPAN_WEEKS)
    lo, hi = sales.span_of(run_dates, lag, span)
    if current:
        sums = sales.daily_sums(raw.filter((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi))))
    else:
        sums = sales.sums_between(raw, lo, hi)
    totals = sales.totals_by_name(sums, product)
    if sold is None:
        return sales.by_run(spark, totals, run_dates, lag, span)
    # Joined by name first: a day goes to the runs that price its product only, not to every run whose window holds it.
    runs, end = sold.select(*RUN_KEYS).distinct(), F.date_sub("as_of", 7 * lag)
    held = (F.col("date") < end) & (F.col("date") >= F.date_sub(end, 7 * span))
    return spread(totals.join(runs, sales.PRODUCT_KEY).where(held), *RUN_KEYS)


def product_rows(spark: SparkSession, raw: DataFrame, product: DataFrame, run_dates: Sequence[dt.date | str],
                 seed: int | None = None, window: tuple[int, int] | None = None, current: bool = False,
                 sold: DataFrame | None = None) -> DataFrame:
    """One row per ``(as_of, product_name)`` with everything the pricing jobs need.

    Columns: ``n_lines`` (all window lines), the least-squares aggregates over the
    demand days (:func:`demand.ols_aggregates`), ``days`` (the demand days sorted by
    date, at most one per window day) and, with a seed, ``train`` (the training
    days' points). Days whose volume is not positive or that have no price count
    as lines but are not demand days. ``sold`` (``as_of``, ``product_name``) names the only rows wanted.
    """
    totals = run_totals(spark, raw, product, run_dates, window, current, sold)
    sales_amount = F.col("volume").cast("double")
    price = sales.exact_daily_price(F.col("revenue"), F.col("volume"))
    valid = (sales_amount > 0) & price.isNotNull()
    days = totals.select("as_of", sales.PRODUCT_KEY, "date", "n_lines",
                         F.when(valid, price).alias("price"), F.when(valid, sales_amount).alias("demand"))
    aggs = [F.sum("n_lines").alias("n_lines"),
            *demand.ols_aggregates(F.col("price"), F.col("demand"), F.col("date"))]
    rows = days.groupBy(*RUN_KEYS).agg(*aggs)
    # The demand days are collected once, as the fit's points; the replay's days and
    # the training points are derived from them after the shuffle.
    extra = [F.transform("pts", lambda p: F.struct(p["date"].alias("date"), p["x"].alias("price"),
                                                   p["y"].alias("demand"))).alias("days")]
    if seed is not None:
        extra.append(F.filter("pts", lambda p: demand.train_flag(seed, F.col(sales.PRODUCT_KEY), p["date"]))
                     .alias("train"))
    return rows.select("*", *extra)


def _top(rows: DataFrame, k: int | None) -> DataFrame:
    if k is None:
        return rows
    w = Window.partitionBy("as_of").orderBy(F.col("n_lines").desc(), F.col(sales.PRODUCT_KEY).asc())
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def _priced(rows: DataFrame, fit: Column, fittable: Column, reason: Column) -> DataFrame:
    """The result row of every product: replayed with the grid of ``fit`` when fittable.

    The fit, grid and replay form one expression held in one column, so reading its
    fields, or filtering on them later, never repeats the replay.
    """
    res = F.when(fittable, repricing.outcome(F.col("days"), demand.grid_from(fit)))
    staged = rows.select("as_of", sales.PRODUCT_KEY, res.alias("_res"), F.size("days").cast("int").alias("n_days"),
                         F.when(fittable, F.lit(None).cast("string")).otherwise(reason).alias("reason"))
    return staged.select(
        "as_of", sales.PRODUCT_KEY, F.col("as_of").alias("date"),
        F.col("_res")["price"].alias("price"), F.col("_res")["next_price"].alias("next_price"),
        F.when(F.col("_res").isNotNull(), F.coalesce(F.col("_res")["is_valid"], F.lit(False))).alias("is_valid"),
        "n_days", "reason")


def _reason(n: Column, distinct: Column) -> Column:
    return F.when(n < 3, F.lit("too_few_days")).when(~distinct, F.lit("constant_price"))


def prices_ols(spark: SparkSession, raw: DataFrame, product: DataFrame,
               run_dates: Sequence[dt.date | str], k: int | None = 3, window: tuple[int, int] | None = None,
               current: bool = False, names: DataFrame | None = None) -> DataFrame:
    """Least-squares prices per ``(as_of, product_name)`` for the top ``k`` (all when ``None``).

    ``names`` (a ``product_name`` column) restricts pricing to those products, with an ``as_of`` column on that run date only.
    """
    sold = names if names is not None and "as_of" in names.columns else None
    rows = product_rows(spark, raw, product, run_dates, None, window, current, sold)
    if names is not None and sold is None:
        rows = rows.join(names, sales.PRODUCT_KEY, "left_semi")
    rows = _top(rows, k)
    reason = _reason(F.col("n"), F.coalesce(F.col("x_min") < F.col("x_max"), F.lit(False)))
    return _priced(rows, demand.ols_struct(), demand.ols_fittable(), reason)


def prices_glm(spark: SparkSession, raw: DataFrame, product: DataFrame,
               run_dates: Sequence[dt.date | str], k: int | None = 4, seed: int = 0) -> DataFrame:
    """Poisson-fit prices per ``(as_of, product_name)``; the fit uses training days, the replay all days."""
    rows = _top(product_rows(spark, raw, product, run_dates, seed), k)
    xs = F.transform("train", lambda p: p["x"])
    distinct = F.coalesce(F.array_min(xs) < F.array_max(xs), F.lit(False))
    fittable = (F.size("train") >= 3) & distinct
    return _priced(rows, demand.poisson_columns(F.col("train")), fittable, _reason(F.size("train"), distinct))


def _single(df: DataFrame) -> DataFrame:
    return df.select(*RESULT_COLUMNS)


def weekly_price_ols(spark: SparkSession, raw: DataFrame, product: DataFrame,
                     as_of: dt.date | str, k: int = 3) -> DataFrame:
    """Recommended prices for the ``k`` best sellers of a run date (least-squares variant)."""
    return _single(prices_ols(spark, raw, product, [dates.as_date(as_of)], k))


def weekly_price_glm(spark: SparkSession, raw: DataFrame, product: DataFrame,
                     as_of: dt.date | str, k: int = 4, seed: int = 0) -> DataFrame:
    """Recommended prices for the ``k`` best sellers of a run date (Poisson variant)."""
    return _single(prices_glm(spark, raw, product, [dates.as_date(as_of)], k, seed))


def catalogue_prices(spark: SparkSession, raw: DataFrame, product: DataFrame,
                     as_of: dt.date | str) -> DataFrame:
    """Least-squares prices for every product sold in the run date's window."""
    return _single(prices_ols(spark, raw, product, [dates.as_date(as_of)], None))


def catalogue_prices_glm(spark: SparkSession, raw: DataFrame, product: DataFrame,
                         as_of: dt.date | str, seed: int = 0) -> DataFrame:
    """Poisson-fit prices for every product sold in the run date's window."""
    return _single(prices_glm(spark, raw, product, [dates.as_date(as_of)], None, seed))


def weekly_price_backfill(spark: SparkSession, raw: DataFrame, product: DataFrame,
                          run_dates: Sequence[dt.date | str], k: int = 3) -> DataFrame:
    """The prediction history a series of weekly runs would have produced, in one job."""
    return prices_ols(spark, raw, product, run_dates, k).select("as_of", *RESULT_COLUMNS)


def weekly_fit_history(spark: SparkSession, raw: DataFrame, product: DataFrame,
                       run_dates: Sequence[dt.date | str]) -> DataFrame:
    """Least-squares fits of every product at each run date."""
    return demand.with_ols_fit(product_rows(spark, raw, product, run_dates), RUN_KEYS)


def weekly_top_products_history(spark: SparkSession, raw: DataFrame, product: DataFrame,
                                run_dates: Sequence[dt.date | str], k: int = 3) -> DataFrame:
    """The best sellers of every run date, ranked separately per date."""
    counts = sales.line_counts(run_totals(spark, raw, product, run_dates), RUN_KEYS)
    return (sales.top_products(counts, k, group_keys=("as_of",))
            .select("as_of", F.col("rank").cast("int").alias("rank"), "product_name", "n_lines"))


def window_fit_coverage(spark: SparkSession, raw: DataFrame, product: DataFrame,
                        run_dates: Sequence[dt.date | str]) -> DataFrame:
    """Per run date: window lines, products, fitted products, day range and negative slopes."""
    fittable = demand.ols_fittable()
    rows = product_rows(spark, raw, product, run_dates).select(
        "as_of", "n_lines", "n", fittable.alias("_fitted"), F.when(fittable, demand.ols_struct()).alias("_fit"))
    fittable = F.col("_fitted")
    slope = F.col("_fit")["slope"]
    per_run = rows.groupBy("as_of").agg(
        F.sum("n_lines").alias("lines"), F.count("*").alias("products"),
        F.count(F.when(fittable, F.lit(1))).alias("fitted"),
        F.min(F.when(fittable, F.col("n"))).alias("min_days"), F.max(F.when(fittable, F.col("n"))).alias("max_days"),
        F.count(F.when(fittable & (slope < 0), F.lit(1))).alias("negative_slopes"))
    runs = spark.createDataFrame([(dates.as_date(d),) for d in sorted(set(map(dates.as_date, run_dates)))],
                                 "as_of date")
    return (runs.join(per_run, "as_of", "left")
            .select("as_of",
                    F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
                    F.coalesce(F.col("fitted"), F.lit(0)).cast("bigint").alias("fitted"),
                    F.col("min_days").cast("int"), F.col("max_days").cast("int"),
                    F.coalesce(F.col("negative_slopes"), F.lit(0)).cast("bigint").alias("negative_slopes")))


# --------------------------------------------------------------------------- saved runs

def weekly_price_ols_job(spark: SparkSession, raw: DataFrame, product: DataFrame, as_of: dt.date | str,
                         prediction_path: str, k: int = 3) -> DataFrame:
    """The weekly job: price the best sellers and append the priced rows to the prediction table.

    The result is checkpointed once, so the rows appended and the rows returned are
    the same computation.
    """
    result = materialize(weekly_price_ols(spark, raw, product, as_of, k))
    write_predictions(spark, result, prediction_path, dates.as_date(as_of), "append")
    return result


def catalogue_prices_job(spark: SparkSession, raw: DataFrame, product: DataFrame, as_of: dt.date | str,
                         results_path: str) -> DataFrame:
    """Price the whole catalogue; store one row per priced product under the run date's partition.

    Returns every product of the window, priced or not (with its reason).
    """
    day = dates.as_date(as_of)
    result = materialize(catalogue_prices(spark, raw, product, day))
    overwrite_partitions(result.filter(F.col("price").isNotNull()).withColumn("as_of", F.lit(day)),
                         results_path, "as_of")
    return result


def weekly_price_backfill_job(spark: SparkSession, raw: DataFrame, product: DataFrame,
                              run_dates: Sequence[dt.date | str], prediction_path: str, k: int = 3) -> DataFrame:
    """Backfill: price every run date in one job and replace those dates in the prediction table."""
    result = materialize(weekly_price_backfill(spark, raw, product, run_dates, k))
    write_predictions(spark, result.select(*RESULT_COLUMNS), prediction_path, None, "replace",
                      run_dates)
    return result
