"""Reports on models, recommendations and prices, on small hand-made tables."""

from __future__ import annotations

import datetime as dt

import pytest
from shelfprice.operators import demand, quality, sales
from shelfprice.plans import evaluation, pooled, pricing
from tests.builders import BASE_DAY, LOAD, demand_lines, line, products, sales as sales_df

LATER = LOAD + dt.timedelta(days=1)
PRODUCTS = [(1, "p", 1), (2, "q", 1)]
RUN = BASE_DAY + dt.timedelta(weeks=62)


def test_backtest_equals_single_fits(spark):
    week = [line(700 + i, 62 * 7 + i, 11 + i % 2, 1.0, 5 + i) for i in range(9)]
    raw, prod = sales_df(spark, demand_lines(20) + week), products(spark, PRODUCTS)
    runs = [RUN, RUN + dt.timedelta(days=1), RUN + dt.timedelta(weeks=9)]
    got = {(r.as_of, r.model): r for r in evaluation.demand_model_backtest(spark, raw, prod, runs).collect()}
    assert set(got) == {(day, model) for day in runs[:2] for model in ("ols", "poisson")}
    for day in runs[:2]:
        window = sales.daily_demand(sales.sales_window(raw, day), prod)
        fits = {"ols": demand.fit_ols(window), "poisson": demand.fit_poisson(demand.train_split(window, 0))}
        days = sales.daily_demand(sales.sales_between(raw, day, day + dt.timedelta(days=6)), prod).collect()
        for model, fit in fits.items():
            f, r = fit.first(), got[day, model]
            gaps = [d.sales_amount - (f.intercept + f.slope * d.price) for d in days]
            assert r.n_test == len(days) and abs(r.mae - sum(map(abs, gaps)) / len(days)) < 1e-9
            assert abs(r.mean_volume - r.mean_predicted - sum(gaps) / len(days)) < 1e-9


def test_impact_compares_with_the_last_charged_price(spark):
    rows = demand_lines(12) + [line(800, 40, 12.0, 1.0, 3), line(801, 41, None), line(802, 62 * 7, 77.0)]
    raw, prod = sales_df(spark, rows), products(spark, PRODUCTS)
    r, = evaluation.price_change_impact(spark, raw, prod, RUN).collect()
    fit = pricing.weekly_fit_history(spark, raw, prod, [RUN]).first()
    assert (r.last_date, r.last_price) == (BASE_DAY + dt.timedelta(days=40), 12.0)
    assert r.price == pricing.catalogue_prices(spark, raw, prod, RUN).first().price
    assert abs(r.volume - (fit.intercept + fit.slope * r.price)) < 1e-9 and abs(r.last_revenue - 12 * r.last_volume) < 1e-9


def test_implausible_prices_on_odd_lines(spark):
    nan, inf = float("nan"), float("inf")
    values = [10, 10, 20, 20, 100, 99, 1, 1.5, 0, -5, nan, inf, None]
    rows = [line(i, None if i == 4 else 0, v) for i, v in enumerate(values)] + [line(4, None, 100)] * 2
    rows += [line(50, 0, 0.0, product_id=2), line(51, 0, nan, product_id=2), line(52, 0, 0.0, product_id=9), line(0, 0, 10, loaded_at=LATER)]
    got = {r.ph_id: r.usual_price for r in quality.implausible_prices(sales_df(spark, rows), products(spark, PRODUCTS)).collect()}
    assert got == {**{i: 10.0 for i in (4, 6, 8, 9, 10, 11)}, 50: None, 51: None}


def test_pooled_lines_fall_for_every_product(spark):
    """Product q rises with its price and r has a single day; a misread price must not count."""
    rising = [line(200 + i, i, 20 + i % 3, 1.0, 3 + i % 3, 2) for i in range(6)] + [line(299, 7, 2000.0, 1.0, 3, 2)]
    rows = demand_lines(20) + rising + [line(300, 3, 8.0, 1.0, 4, 3), line(301, 3, 0.0, 1.0, 4, 4)]
    prod = products(spark, [*PRODUCTS, (3, "r", 1), (4, "free", 1)])
    runs = [RUN, RUN + dt.timedelta(days=3), RUN + dt.timedelta(weeks=20)]
    got = {(r.as_of, r.product_name): r for r in pooled.pooled_demand_prices(spark, sales_df(spark, rows), prod, runs).collect()}
    assert {name for day, name in got if day == RUN} == {"p", "q", "r"} and len({day for day, _ in got}) == 2
    for r in got.values():
        assert r.slope < 0 < r.intercept and r.price == pytest.approx(-r.intercept / 2 / r.slope)
    r, q = got[RUN, "r"], got[RUN, "q"]
    assert r.n_days == 1 and r.intercept + r.slope * 8 == pytest.approx(4)
    assert q.n_days == 7 and q.intercept + q.slope * 21 == pytest.approx(4)
    alone = pooled.pooled_demand_prices(spark, sales_df(spark, rows), prod, [RUN]).collect()
    assert {(x.product_name, x.price) for x in alone} == {(name, x.price) for (day, name), x in got.items() if day == RUN}
