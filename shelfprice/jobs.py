"""Ready-to-run jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` plus keyword parameters whose defaults are the
documented example run (run date 2023-06-01, weekly runs every Monday from
2022-03-07 to 2023-06-26). Jobs read the raw tables with their declared schemas
and reduce the sales lines to current lines (latest load per line id) themselves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.functions import dates
from shelfprice.operators import (category, demand, predictions, quality, repricing, runlog, sales,
                                  sketches, tutor)
from shelfprice.plans import evaluation, pooled, pricing
from shelfprice.sources.tables import read_table

AS_OF = dt.date(2023, 6, 1)
RUNS_START = dt.date(2022, 3, 7)
RUNS_END = dt.date(2023, 6, 26)
BETWEEN_LO = dt.date(2022, 4, 1)
BETWEEN_HI = dt.date(2022, 4, 8)
SEED = 0


def weekly_runs(start: dt.date = RUNS_START, end: dt.date = RUNS_END) -> list[dt.date]:
    """Weekly run dates from ``start`` to ``end`` inclusive."""
    return dates.weekly_dates(start, end)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_history")


def _product(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product")


def _window_daily(spark: SparkSession, folder: str, as_of) -> DataFrame:
    lines = sales.sales_window(_raw(spark, folder), as_of)
    return sales.daily_demand(lines, _product(spark, folder))


# --------------------------------------------------------------------------- sales lines

def sales_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines: the latest load of every line id."""
    return sales.current_lines(_raw(spark, folder))


def sales_window(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Current lines in the run date's 35-day window."""
    return sales.sales_window(_raw(spark, folder), as_of)


def sales_between(spark: SparkSession, folder: str, lo=BETWEEN_LO, hi=BETWEEN_HI) -> DataFrame:
    """Current lines dated in a closed range."""
    return sales.sales_between(_raw(spark, folder), lo, hi)


def product_sales(spark: SparkSession, folder: str, names: Sequence[str]) -> DataFrame:
    """Current lines of the named products."""
    raw = _raw(spark, folder)
    return sales.product_sales(sales.current_lines(raw), _product(spark, folder), names, raw)


def line_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Exact volume and revenue of every current line."""
    return sales.line_measures(sales.current_lines(_raw(spark, folder)))


def sales_with_product(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines with product name and category attached."""
    raw = _raw(spark, folder)
    return sales.sales_with_product(sales.current_lines(raw), _product(spark, folder), raw)


def product_line_counts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Lines per product in the run date's window."""
    return sales.product_line_counts(sales.sales_window(_raw(spark, folder), as_of), _product(spark, folder))


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily volume, revenue and price of every product over all history."""
    return sales.daily_demand(sales.current_lines(_raw(spark, folder)), _product(spark, folder))


def price_range(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Lowest and highest daily price per product in the window."""
    return sales.price_range(_window_daily(spark, folder, as_of))


def top_products(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 3) -> DataFrame:
    """The ``k`` products with most window lines."""
    counts = sales.product_line_counts(sales.sales_window(_raw(spark, folder), as_of), _product(spark, folder))
    return sales.top_products(counts, k).select("product_name", "n_lines", F.col("rank").cast("int"))


def unknown_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids that lines reference but the product table lacks."""
    return sales.unknown_product_sales(sales.current_lines(_raw(spark, folder)), _product(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price percentiles of every product over all history."""
    raw = _raw(spark, folder)
    return sketches.approx_price_quantiles(sales.current_lines(raw), _product(spark, folder))


def approx_distinct_stores(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stores per product and sales week."""
    return sketches.approx_distinct_stores(sales.current_lines(_raw(spark, folder)), _product(spark, folder))


# --------------------------------------------------------------------------- data quality

def product_name_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Product names normalised to keys and numeric codes."""
    return quality.product_name_codes(_product(spark, folder))


def duplicate_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Line ids stored more than once."""
    return quality.duplicate_sales_report(_raw(spark, folder))


def implausible_prices(spark: SparkSession, folder: str, factor: float = 10) -> DataFrame:
    """Lines whose price is zero or far from the product's usual price."""
    return quality.implausible_prices(_raw(spark, folder), _product(spark, folder), factor)


def price_change_response(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly volume and revenue before and after every change of a shelf price."""
    return quality.price_change_response(_raw(spark, folder), _product(spark, folder))


def sales_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the raw sales table."""
    return quality.sales_null_profile(_raw(spark, folder))


def late_sales_report(spark: SparkSession, folder: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Window lines loaded only after each weekly run started."""
    runs = run_dates or weekly_runs()
    lo, hi = sales.span_of(runs)
    return quality.late_sales_report(spark, sales.current_lines(_raw(spark, folder), lo, hi), runs)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key and length violations of all six stored tables."""
    names = ["price_history", "product", "category", "price_prediction_history", "dag_runs", "tutor"]
    return quality.constraint_violations({n: read_table(spark, folder, n) for n in names})


# --------------------------------------------------------------------------- demand models

def fit_ols(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Least-squares demand fits of the window's products."""
    return demand.fit_ols(_window_daily(spark, folder, as_of))


def fit_intervals(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """95 % confidence intervals of the least-squares fits."""
    return demand.fit_intervals(demand.fit_ols(_window_daily(spark, folder, as_of)))


def train_split(spark: SparkSession, folder: str, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Training-day flags of the window's daily rows."""
    return demand.train_split(_window_daily(spark, folder, as_of), seed).select(
        "product_name", "date", "price", "sales_amount", "is_train")


def fit_poisson(spark: SparkSession, folder: str, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Penalised Poisson fits on training days."""
    return demand.fit_poisson(demand.train_split(_window_daily(spark, folder, as_of), seed))


def fit_poisson_holdout(spark: SparkSession, folder: str, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Poisson fits scored on held-out days."""
    split = demand.train_split(_window_daily(spark, folder, as_of), seed)
    return demand.fit_poisson_holdout(demand.fit_poisson(split), split)


def hypothesis_grid(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """20 candidate lines around each least-squares fit."""
    return demand.hypothesis_grid(demand.fit_ols(_window_daily(spark, folder, as_of)))


def optimal_prices(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Revenue-optimal price of each fitted line."""
    return demand.optimal_prices(demand.fit_ols(_window_daily(spark, folder, as_of)))


def demand_curves(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Every candidate line tabulated around the observed price range."""
    daily = _window_daily(spark, folder, as_of)
    return demand.demand_curves(demand.hypothesis_grid(demand.fit_ols(daily)), sales.price_range(daily))


def price_elasticity(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Price elasticity of demand at the mean price of each fitted product."""
    return demand.price_elasticity(_window_daily(spark, folder, as_of))


def fit_residuals(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Observed against fitted demand per window day."""
    daily = _window_daily(spark, folder, as_of)
    return demand.fit_residuals(demand.fit_ols(daily), daily)


def demand_model_backtest(spark: SparkSession, folder: str, run_dates: Sequence | None = None, seed: int = SEED) -> DataFrame:
    """Both demand models of every weekly run against the sales of the week that it prices."""
    return evaluation.demand_model_backtest(spark, _raw(spark, folder), _product(spark, folder), run_dates or weekly_runs(), seed)


def pooled_demand_prices(spark: SparkSession, folder: str, run_dates: Sequence | None = None) -> DataFrame:
    """A usable price for every product sold in each run's window, learned across products."""
    return pooled.pooled_demand_prices(spark, _raw(spark, folder), _product(spark, folder), run_dates or weekly_runs())


def recommendation_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue before and after each run, for followed recommendations and for the others."""
    return predictions.recommendation_outcomes(read_table(spark, folder, "price_prediction_history"), daily_demand(spark, folder))


def price_change_impact(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Expected volume and revenue at each recommended price and at the price last charged."""
    return evaluation.price_change_impact(spark, _raw(spark, folder), _product(spark, folder), as_of)


def unfitted_products(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Window products without a least-squares fit, with the reason."""
    lines = sales.sales_window(_raw(spark, folder), as_of)
    product = _product(spark, folder)
    return demand.unfitted_products(sales.product_line_counts(lines, product), sales.daily_demand(lines, product))


# --------------------------------------------------------------------------- repricing

def demand_shifts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Days whose demand moved more than 5 % from the last flagged day."""
    return repricing.demand_shifts(_window_daily(spark, folder, as_of))


def interval_demand(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Mean demand since the previous shift, per day."""
    return repricing.interval_demand(_window_daily(spark, folder, as_of))


def best_hypothesis(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The candidate line that best explains each observed day."""
    daily = _window_daily(spark, folder, as_of)
    return repricing.best_hypothesis(daily, demand.fit_ols(daily))


def price_path(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """The recommended price in force on each replayed day."""
    daily = _window_daily(spark, folder, as_of)
    return repricing.price_path(daily, demand.fit_ols(daily))


def recommended_price(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Each fitted product's price for the run date."""
    daily = _window_daily(spark, folder, as_of)
    return repricing.recommended_price(daily, demand.fit_ols(daily), F.lit(dates.as_date(as_of)))


def price_phases(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Repricing phase of each window day."""
    return repricing.price_phases(_window_daily(spark, folder, as_of))


# --------------------------------------------------------------------------- pricing jobs

def weekly_price_ols(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 3) -> DataFrame:
    """Prices of the best sellers from least-squares fits (not saved)."""
    return pricing.weekly_price_ols(spark, _raw(spark, folder), _product(spark, folder), as_of, k)


def weekly_price_glm(spark: SparkSession, folder: str, as_of=AS_OF, k: int = 4, seed: int = SEED) -> DataFrame:
    """Prices of the best sellers from Poisson fits on training days."""
    return pricing.weekly_price_glm(spark, _raw(spark, folder), _product(spark, folder), as_of, k, seed)


def catalogue_prices(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Least-squares prices of every product in the window (not saved)."""
    return pricing.catalogue_prices(spark, _raw(spark, folder), _product(spark, folder), as_of)


def catalogue_prices_glm(spark: SparkSession, folder: str, as_of=AS_OF, seed: int = SEED) -> DataFrame:
    """Poisson-fit prices of every product in the window."""
    return pricing.catalogue_prices_glm(spark, _raw(spark, folder), _product(spark, folder), as_of, seed)


def weekly_price_backfill(spark: SparkSession, folder: str, run_dates: Sequence[dt.date] | None = None,
                          k: int = 3) -> DataFrame:
    """The prediction history of a series of weekly runs, in one job (not saved)."""
    return pricing.weekly_price_backfill(spark, _raw(spark, folder), _product(spark, folder),
                                         run_dates or weekly_runs(), k)


def weekly_fit_history(spark: SparkSession, folder: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """Least-squares fits of every product at every weekly run date."""
    return pricing.weekly_fit_history(spark, _raw(spark, folder), _product(spark, folder),
                                      run_dates or weekly_runs())


def weekly_top_products_history(spark: SparkSession, folder: str, run_dates: Sequence[dt.date] | None = None,
                                k: int = 3) -> DataFrame:
    """Best sellers of every weekly run date."""
    return pricing.weekly_top_products_history(spark, _raw(spark, folder), _product(spark, folder),
                                               run_dates or weekly_runs(), k)


def window_fit_coverage(spark: SparkSession, folder: str, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
    """How much of the catalogue each weekly window can price."""
    return pricing.window_fit_coverage(spark, _raw(spark, folder), _product(spark, folder),
                                       run_dates or weekly_runs())


# --------------------------------------------------------------------------- prediction history

def _history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_prediction_history")


def prediction_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction rows without rerun duplicates."""
    return predictions.prediction_dedupe(_history(spark, folder))


def prediction_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest recommendation per product code."""
    return predictions.prediction_latest(_history(spark, folder))


def prediction_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each recommendation against the product's previous run."""
    return predictions.prediction_price_changes(_history(spark, folder))


def prediction_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Each recommendation against the price charged in the following week."""
    daily = sales.daily_demand(sales.current_lines(_raw(spark, folder)), _product(spark, folder))
    return predictions.prediction_backtest(_history(spark, folder), daily)


def preview_predictions(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` prediction rows by key."""
    return predictions.preview_predictions(_history(spark, folder), n)


def assign_keys(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Keys for the run date's catalogue prices, continuing the prediction table's keys."""
    prices = catalogue_prices(spark, folder, as_of)
    return predictions.assign_keys(_history(spark, folder), prices, as_of)


# --------------------------------------------------------------------------- run log, tutor, categories

def run_log_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log records per date and normalised job name."""
    return runlog.run_log_normalized(read_table(spark, folder, "dag_runs"))


def missed_runs(spark: SparkSession, folder: str, start=RUNS_START, end=RUNS_END,
                jobs: Sequence[str] = runlog.DEFAULT_JOBS) -> DataFrame:
    """Weekly run slots that left no record."""
    return runlog.missed_runs(spark, read_table(spark, folder, "dag_runs"), start, end, jobs)


def tutor_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Tutor rows collapsed per person and speciality."""
    return tutor.tutor_dedupe(read_table(spark, folder, "tutor"))


def category_tree_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Depth and path of every category node."""
    return category.tree_levels(read_table(spark, folder, "category"))


def category_tree_check(spark: SparkSession, folder: str) -> DataFrame:
    """Category nodes that break the tree's shape."""
    return category.tree_check(read_table(spark, folder, "category"), _product(spark, folder))


def category_sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales rolled up to every category node."""
    return category.category_sales_rollup(sales.current_lines(_raw(spark, folder)), _product(spark, folder),
                                          read_table(spark, folder, "category"))
