"""Edge cases of the sales, demand and repricing operators, on rows the tests build."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfprice.functions import dates
from shelfprice.operators import demand, repricing, sales
from shelfprice.plans import pricing
from tests.builders import BASE_DAY, LOAD, line, lines_for_series, products, sales as sales_df, series

AS_OF = dt.date(2023, 6, 1)  # window [2022-03-24, 2022-04-28)


def shifts(spark, volumes):
    daily = series(spark, "p", list(range(10, 10 + len(volumes))), volumes)
    return [r.triggered for r in repricing.demand_shifts(daily).orderBy("t").collect()]


def test_shift_uses_anchor_not_previous_day(spark):
    assert shifts(spark, [100, 97, 94]) == [False, False, True]


def test_shift_division_by_todays_demand(spark):
    assert shifts(spark, [105, 100]) == [False, True]
    assert shifts(spark, [100, 105]) == [False, False]


def test_window_bounds_half_open_and_between_closed(spark):
    lo, hi = dates.window_bounds(AS_OF)
    assert (lo, hi) == (dt.date(2022, 3, 24), dt.date(2022, 4, 28)) and (hi - lo).days == 35
    rows = [line(1, lo, 10), line(2, hi, 10), line(3, lo - dt.timedelta(days=1), 10), line(4, None, 10)]
    raw = sales_df(spark, rows)
    assert sorted(r.ph_id for r in sales.sales_window(raw, AS_OF).collect()) == [1]
    assert sorted(r.ph_id for r in sales.sales_between(raw, lo, hi).collect()) == [1, 2]
    assert sales.sales_between(raw, hi, lo).count() == 0


def test_current_lines_latest_version_and_copies(spark):
    later = LOAD + dt.timedelta(days=3)
    rows = [line(1, 0, 10), line(1, 0, 10), line(1, 0, 12, loaded_at=later), line(2, 0, 5), line(2, 0, 5)]
    cur = {r.ph_id: r.price for r in sales.current_lines(sales_df(spark, rows)).collect()}
    assert cur == {1: 12.0, 2: 5.0}


def test_current_line_moved_out_of_window(spark):
    later = LOAD + dt.timedelta(days=3)
    rows = [line(1, 0, 10), line(1, -30, 10, loaded_at=later)]
    assert sales.sales_window(sales_df(spark, rows), AS_OF).count() == 0


def test_empty_window_keeps_schema(spark):
    raw = sales_df(spark, [line(1, -400, 10)])
    out = pricing.catalogue_prices(spark, raw, products(spark, [(1, "p", 1)]), AS_OF)
    assert out.count() == 0
    assert out.columns == pricing.RESULT_COLUMNS


def test_perfectly_linear_demand_has_zero_errors(spark):
    fit = demand.fit_ols(series(spark, "p", [10, 11, 12, 13], [100, 90, 80, 70])).collect()[0]
    assert fit.slope == pytest.approx(-10.0) and fit.slope_se == pytest.approx(0.0, abs=1e-9)
    assert fit.intercept_se == pytest.approx(0.0, abs=1e-7)


def test_identical_hypotheses_lowest_index_wins(spark):
    daily = series(spark, "p", [10, 11, 12, 13], [100, 90, 80, 70])
    best = repricing.best_hypothesis(daily, demand.fit_ols(daily)).collect()
    assert {r.h for r in best} == {0}


def test_upward_demand_is_not_valid(spark):
    fit = demand.fit_ols(series(spark, "p", [10, 11, 12, 13], [60, 70, 75, 90]))
    assert demand.optimal_prices(fit).collect()[0].is_valid is False


def test_unfitted_reasons_and_zero_volume_days(spark):
    prod = products(spark, [(1, "two_days", 1), (2, "flat", 1), (3, "three", 1), (4, "zero", 1)])
    rows = (lines_for_series(1, [10, 11], [5, 6], 1)
            + lines_for_series(2, [10, 10, 10, 10], [5, 6, 7, 8], 10)
            + lines_for_series(3, [10, 11, 12], [9, 7, 4], 20)
            + [line(30, 0, 10, 0.0, 1, 4), line(31, 1, 10, 1.0, -1, 4)])
    out = {r.product_name: r for r in pricing.catalogue_prices(spark, sales_df(spark, rows), prod, AS_OF).collect()}
    assert (out["two_days"].reason, out["two_days"].n_days) == ("too_few_days", 2)
    assert (out["flat"].reason, out["flat"].n_days) == ("constant_price", 4)
    assert out["three"].reason is None and out["three"].n_days == 3 and out["three"].price is not None
    assert (out["zero"].reason, out["zero"].n_days) == ("too_few_days", 0)


def test_top_k_ties_by_name_and_null_names(spark):
    prod = products(spark, [(1, "b", 1), (2, "a", 1), (3, None, 1), (4, "  ", 1), (5, " c ", 1)])
    rows = [line(i, 0, 10, product_id=1 + (i % 5)) for i in range(1, 21)]
    counts = sales.product_line_counts(sales_df(spark, rows), prod)
    top = sales.top_products(counts, 3).collect()
    assert [(r.product_name, r["rank"]) for r in top] == [("a", 1), ("b", 2), ("c", 3)]


def test_quotes_in_names_are_data(spark):
    prod = products(spark, [(1, "it's \"x\"", 1), (2, "other", 1)])
    rows = [line(1, 0, 10, product_id=1), line(2, 0, 10, product_id=2)]
    kept = sales.product_sales(sales_df(spark, rows), prod, ["it's \"x\""]).collect()
    assert [r.ph_id for r in kept] == [1] and kept[0].product_name == "it's \"x\""


def test_unknown_products_are_dropped_and_reported(spark):
    prod = products(spark, [(1, "p", 1)])
    raw = sales_df(spark, [line(1, 0, 10, product_id=1), line(2, 0, 10, product_id=99), line(3, 5, 10, product_id=99),
                           line(4, 0, 10, product_id=None)])
    assert [r.ph_id for r in sales.sales_with_product(raw, prod).collect()] == [1]
    unknown = sales.unknown_product_sales(raw, prod).collect()
    assert [(r.product_id, r.n_lines, r.first_date, r.last_date) for r in unknown] == [
        (99, 2, BASE_DAY, BASE_DAY + dt.timedelta(days=5))]


def test_null_price_lowers_the_day_price(spark):
    prod = products(spark, [(1, "p", 1)])
    raw = sales_df(spark, [line(1, 0, 10, 1, 1), line(2, 0, None, 1, 1)])
    r = sales.daily_demand(raw, prod).collect()[0]
    assert (r.sales_amount, r.price) == (2.0, 5.0)


def test_three_or_four_days_are_priced(spark):
    prod = products(spark, [(1, "p", 1)])
    raw = sales_df(spark, lines_for_series(1, [10, 12, 11, 13], [9, 6, 8, 5]))
    r = pricing.weekly_price_ols(spark, raw, prod, AS_OF).collect()[0]
    assert r.n_days == 4 and r.reason is None and r.price is not None


def test_hot_key_join_equals_plain_join(spark):
    from shelfprice.operators.joins import hot_keys, join_unique_dimension
    # Product 1 holds most lines, product 5 has no product row, some ids are null.
    facts = spark.createDataFrame([(i, 1 if i % 10 else (i % 7) + 2) for i in range(1, 2001)] + [(9999, None), (9998, 5)],
                                  "ph_id long, product_id long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (6, "f"), (7, "g"), (8, "h")],
                                "product_id long, name string")
    assert [tuple(r) for r in hot_keys(facts, "product_id", 0.2, 100).collect()] == [(1, 18)]
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = join_unique_dimension(facts, dim, "product_id", how, 0.2, rows_per_task=100)
        split = sorted(repr(tuple(r)) for r in salted.collect())
        plain = sorted(repr(tuple(r)) for r in facts.join(dim, "product_id", how).collect())
        assert split == plain, how
