"""Plan shape: the window filter reaches the scan, and pricing does not loop over products."""

from __future__ import annotations

import datetime as dt

from shelfprice.operators import sales
from shelfprice.plans import pricing
from shelfprice.sources.tables import read_table
from tests.builders import lines_for_series, products, sales as sales_df

AS_OF = dt.date(2023, 6, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_reaches_the_scan(spark, sf001):
    df = sales.sales_window(read_table(spark, sf001, "price_history"), AS_OF)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2022-03-24), LessThan(date,2022-04-28)" in plan


def test_pricing_reads_only_needed_columns(spark, sf001):
    raw, product = read_table(spark, sf001, "price_history"), read_table(spark, sf001, "product")
    plan = _plan(pricing.catalogue_prices(spark, raw, product, AS_OF))
    assert "store_location_geo_clust" not in plan and "product_cluster_id" not in plan


def _jobs_for(spark, n_products):
    rows, prods = [], []
    for p in range(1, n_products + 1):
        rows += lines_for_series(p, [10, 12, 11, 13], [9, 6, 8, 5], first_id=p * 100)
        prods.append((p, f"name{p}", 1))
    raw, prod = sales_df(spark, rows), products(spark, prods)
    tracker = spark.sparkContext.statusTracker()
    group = f"count-{n_products}"
    spark.sparkContext.setJobGroup(group, group)
    pricing.catalogue_prices(spark, raw, prod, AS_OF).collect()
    spark.sparkContext.setJobGroup("", "")
    return len(tracker.getJobIdsForGroup(group))


def test_job_count_does_not_grow_with_products(spark):
    assert _jobs_for(spark, 2) == _jobs_for(spark, 40)


def test_filters_do_not_multiply_the_replay(spark, sf001):
    from pyspark.sql import functions as F
    raw, product = read_table(spark, sf001, "price_history"), read_table(spark, sf001, "product")
    prices = pricing.catalogue_prices(spark, raw, product, AS_OF)
    plain = prices._jdf.queryExecution().optimizedPlan().toString()
    filtered = prices.filter(F.col("price").isNotNull() & (F.col("next_price") > 0))._jdf \
        .queryExecution().optimizedPlan().toString()
    assert filtered.count("aggregate(") <= 3 * plain.count("aggregate(")


def test_replay_chooses_a_candidate_once_per_shift(spark):
    from pyspark.sql import functions as F

    from shelfprice.operators import repricing
    # The smallest error, and the first candidate that has it.
    assert str(repricing.replay(F.col("days"), F.col("grid"))).count("array_min(") == 2


def test_backtest_fits_each_product_once(spark):
    from shelfprice.plans import evaluation
    raw, prod = sales_df(spark, lines_for_series(1, [10, 12, 11], [9, 6, 8], 1)), products(spark, [(1, "p", 1)])
    out = evaluation.demand_model_backtest(spark, raw, prod, [AS_OF])
    assert out._jdf.queryExecution().optimizedPlan().toString().count("map_from_arrays(") == 1


def test_days_go_only_to_the_runs_that_price_their_product(spark):
    raw = sales_df(spark, lines_for_series(1, [10, 12, 11], [9, 6, 8], 1) + lines_for_series(2, [5, 6, 7], [3, 2, 2], 50))
    prod = products(spark, [(1, "p", 1), (2, "q", 1)])
    runs = [dt.date(2022, 3, 25 + i) for i in range(3)]
    sold = spark.createDataFrame([(runs[1], "p"), (runs[1], "p"), (runs[2], "q")], "as_of date, product_name string")
    got = pricing.run_totals(spark, raw, prod, runs, (0, 5), sold=sold).groupBy("as_of", "product_name").count().collect()
    assert {tuple(r) for r in got} == {(runs[1], "p", 2), (runs[2], "q", 3)}
