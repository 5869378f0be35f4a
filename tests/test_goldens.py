"""Worked examples: daily sums, both fits, intervals, the replay, logged grid values and phases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfprice.operators import demand, repricing, sales
from shelfprice.functions.stats import t_quantile
from tests.builders import line, products, sales as sales_df, series

PRICES = [10, 11, 12, 13, 14, 15]
VOLUMES = [100, 97, 88, 86, 70, 69]


def test_daily_demand_example(spark):
    day = dt.date(2022, 4, 1)
    rows = [line(1, day, 10, 0.5, 2), line(2, day, 20, 1, 3)]
    prod = products(spark, [(1, "p", 1)])
    two = sales.daily_demand(sales_df(spark, rows), prod).collect()
    assert [(r.sales_amount, r.revenue, r.price) for r in two] == [(4.0, 70.0, 17.5)]
    three = sales.daily_demand(sales_df(spark, rows + [line(3, day, None, 1, 1)]), prod).collect()
    assert [(r.sales_amount, r.revenue, r.price) for r in three] == [(5.0, 70.0, 14.0)]


def test_least_squares_fit(spark):
    fit = demand.fit_ols(series(spark, "p", PRICES, VOLUMES)).collect()[0]
    assert fit.n_days == 6
    assert fit.slope == pytest.approx(-6.8, abs=1e-9)
    assert fit.intercept == pytest.approx(170.0, abs=1e-9)
    assert fit.slope_se == pytest.approx(0.851889, abs=1e-6)
    assert fit.intercept_se == pytest.approx(10.747536, abs=1e-6)


def test_intervals(spark):
    fit = demand.fit_ols(series(spark, "p", PRICES, VOLUMES))
    r = demand.fit_intervals(fit).collect()[0]
    assert (r.slope_lo, r.slope_hi) == pytest.approx((-9.1652, -4.4348), abs=1e-4)
    assert (r.intercept_lo, r.intercept_hi) == pytest.approx((140.1601, 199.8399), abs=1e-4)
    assert t_quantile(0.975, 4) == pytest.approx(2.776445, abs=1e-6)
    assert t_quantile(0.975, 31) == pytest.approx(2.039513, abs=1e-6)


def test_poisson_fit_all_days(spark):
    split = series(spark, "p", PRICES, VOLUMES).withColumn("is_train", F.lit(True))
    r = demand.fit_poisson(split).collect()[0]
    assert (r.slope, r.intercept) == pytest.approx((-6.201453, 162.380034), abs=1e-6)
    assert (r.slope_se, r.intercept_se) == pytest.approx((2.084387, 26.765605), abs=1e-6)
    assert r.converged


def test_replay_example(spark):
    daily = series(spark, "p", PRICES, VOLUMES)
    fit = demand.fit_ols(daily)
    path = repricing.price_path(daily, fit).orderBy("t").collect()
    assert [r.price for r in path] == pytest.approx([10.406089] * 3 + [11.459509] * 2 + [11.240351], abs=1e-6)
    assert [r.triggered for r in path] == [False, False, True, False, True, False]
    assert [r.h for r in path] == [0, 0, 0, 3, 3, 5]
    means = repricing.interval_demand(daily).orderBy("t").collect()
    assert [r.interval_mean for r in means] == pytest.approx([100, 98.5, 95, 86, 78, 69])
    assert [r.segment for r in means] == [0, 0, 0, 1, 1, 2]
    rec = repricing.recommended_price(daily, fit, F.lit(dt.date(2023, 6, 1))).collect()[0]
    assert rec.price == pytest.approx(11.240351, abs=1e-6) and rec.n_days == 6
    five = daily.filter(F.col("date") < dt.date(2022, 3, 29))
    rec5 = repricing.recommended_price(five, fit, F.lit(dt.date(2023, 6, 1))).collect()[0]
    assert (rec5.price, rec5.next_price) == pytest.approx((11.459509, 11.240351), abs=1e-6)
    assert rec5.n_days == 5


def test_logged_grid_values(spark):
    fit = spark.createDataFrame([("p", 33, -176.9830, 4371.2685, 325.0047, 6563.9852)],
                                "product_name string, n_days int, slope double, intercept double, "
                                "slope_se double, intercept_se double")
    grid = {r.h: r.p_opt for r in demand.hypothesis_grid(fit).collect()}
    assert len(grid) == 20
    assert grid[0] == pytest.approx(-2.184034, abs=1e-3)
    assert grid[2] == pytest.approx(4.353959, abs=1e-3)
    assert grid[11] == pytest.approx(7.933766, abs=1e-3)
    assert grid[16] == pytest.approx(-3.679446, abs=1e-3)
    r = demand.fit_intervals(fit).collect()[0]
    assert (r.slope_lo, r.slope_hi) == pytest.approx((-839.8346, 485.8685), abs=1e-3)
    assert (r.intercept_lo, r.intercept_hi) == pytest.approx((-9016.0675, 17758.6046), abs=1e-2)


@pytest.mark.parametrize("days,counts", [(5, [0, 2, 4, 0]), (14, [0, 2, 6, 7]), (15, [2, 4, 6, 4]),
                                         (35, [2, 4, 8, 22])])
def test_phase_lengths(spark, days, counts):
    T = days + 1
    L0, L1, L2 = spark.range(1).select(*[c.alias(f"l{i}") for i, c in enumerate(
        repricing.phase_lengths(F.lit(float(T))))]).first()
    assert [L0, L1, L2, max(0, T - L0 - L1 - L2)] == counts
    daily = series(spark, "p", list(range(1, days + 1)), [10] * days)
    phases = [r.phase for r in repricing.price_phases(daily).orderBy("t").collect()]
    assert len(phases) == days
    expected = [0] * counts[0] + [1] * counts[1] + [2] * counts[2] + [3] * counts[3]
    assert phases == expected[:days]
