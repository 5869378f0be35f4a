"""Quantiles: Student's t at any length, price percentiles by exact ranks, and consecutive keys."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shelfprice.functions.stats import t_quantile, t_quantile_column
from shelfprice.operators import sketches
from shelfprice.operators.numbering import number_rows
from tests.builders import line, products, sales


def test_t_quantiles_of_short_and_long_series(spark):
    column = t_quantile_column(F.col("id"))
    got = {r.id: r.t for r in spark.range(0, 2001, 1).select("id", column.alias("t")).collect()}
    assert got[0] is None
    for df, want in ((1, 12.706204736), (2, 4.302652730), (498, t_quantile(0.975, 498)), (2000, t_quantile(0.975, 2000))):
        assert got[df] == pytest.approx(want, rel=1e-9)


def test_price_percentiles_by_rank(spark):
    prices = [1.0] * 50 + [2.0, 3.0, 4.0, 5.0] * 10 + [90.0] * 10
    rows = [line(i, 0, p, product_id=1 + i % 2) for i, p in enumerate(prices)] + [line(999, 0, None)]
    got = sketches.approx_price_quantiles(sales(spark, rows), products(spark, [(1, "a", 1), (2, " a ", 1)])).collect()
    ranked = sorted(prices)
    assert [(r.n_lines, r.p10, r.p50, r.p90) for r in got] == [
        (100, *(ranked[math.ceil(q * 100) - 1] for q in (0.1, 0.5, 0.9)))]


def test_keys_are_consecutive_over_partitions(spark):
    got = number_rows(spark.range(1000).repartition(7), ["id"], 5, "key").collect()
    assert sorted((r.id, r.key) for r in got) == [(i, i + 6) for i in range(1000)]
