"""Laws: order and partitioning change nothing, a product alone equals it in a batch,
several run dates equal single runs, and dedupe and merge behave as their laws say."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfprice import jobs
from shelfprice.operators import demand, sales
from shelfprice.plans import pricing
from shelfprice.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "price_history"), read_table(spark, sf001, "product")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_and_partitioning_change_nothing(spark, tables):
    raw, product = tables
    base = _rows(pricing.catalogue_prices(spark, raw, product, jobs.AS_OF))
    shuffled = raw.repartition(13).orderBy(F.rand(7))
    assert _rows(pricing.catalogue_prices(spark, shuffled, product.repartition(3), jobs.AS_OF)) == base


def test_product_alone_equals_batch(spark, tables):
    raw, product = tables
    batch = {r.product_name: tuple(r) for r in pricing.catalogue_prices(spark, raw, product, jobs.AS_OF).collect()}
    name = sorted(n for n, r in batch.items() if r[2] is not None)[0]
    ids = [r.product_id for r in sales.keyed_products(product).filter(F.col("product_name") == name).collect()]
    alone = pricing.catalogue_prices(spark, raw.filter(F.col("product_id").isin(ids)), product, jobs.AS_OF).collect()
    assert [tuple(r) for r in alone] == [batch[name]]


def test_backfill_equals_single_runs(spark, tables):
    raw, product = tables
    runs = [dt.date(2022, 3, 7), dt.date(2022, 3, 14), dt.date(2023, 6, 26)]
    together = _rows(pricing.weekly_price_backfill(spark, raw, product, runs))
    apart = sorted(tuple([r] + list(row)) for r in runs
                   for row in pricing.weekly_price_ols(spark, raw, product, r).collect())
    assert together == apart


def test_fit_history_equals_single_fits(spark, tables):
    raw, product = tables
    runs = [dt.date(2022, 9, 5), dt.date(2022, 9, 12)]
    together = {(r.as_of, r.product_name): r for r in pricing.weekly_fit_history(spark, raw, product, runs).collect()}
    for run in runs:
        daily = sales.daily_demand(sales.sales_window(raw, run), product)
        for r in demand.fit_ols(daily).collect():
            t = together.pop((run, r.product_name))
            assert t.slope == pytest.approx(r.slope, rel=1e-9, abs=1e-12)
            assert t.n_days == r.n_days
    assert not together


def test_dedupe_laws(spark, tables):
    raw, _ = tables
    once = sales.current_lines(raw)
    assert once.count() == once.select("ph_id").distinct().count()
    assert _rows(sales.current_lines(once)) == _rows(once)
    assert _rows(sales.current_lines(raw.unionByName(raw.limit(500)))) == _rows(once)


def test_glm_job_equals_its_operators(spark, tables):
    raw, product = tables
    got = {r.product_name: r for r in pricing.catalogue_prices_glm(spark, raw, product, jobs.AS_OF).collect()}
    daily = sales.daily_demand(sales.sales_window(raw, jobs.AS_OF), product)
    split = demand.train_split(daily, 0)
    fit = demand.fit_poisson(split)
    from shelfprice.operators import repricing
    rec = repricing.recommended_price(daily, fit.drop("converged"), F.lit(jobs.AS_OF)).collect()
    assert rec
    for r in rec:
        g = got[r.product_name]
        assert g.reason is None and g.n_days == r.n_days
        assert (g.price is None and r.price is None) or g.price == pytest.approx(r.price, rel=1e-9)
    fitted = {r.product_name for r in fit.collect()}
    assert {n for n, r in got.items() if r.reason is None} == fitted


def test_odd_tables_keep_the_laws(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw, product = read_table(spark, odd, "price_history"), read_table(spark, odd, "product")
    cur = sales.current_lines(raw)
    assert cur.count() == cur.select("ph_id").distinct().count()
    out = pricing.catalogue_prices(spark, raw, product, jobs.AS_OF)
    assert out.count() == out.select("product_name").distinct().count()
    assert out.filter(F.col("product_name").isNull() | (F.col("product_name") == "")).count() == 0
