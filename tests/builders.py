"""Small sales, product and category tables built by the tests.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shelfprice import schemas

BASE_DAY = dt.date(2022, 3, 24)
LOAD = dt.datetime(2022, 6, 1, 1, 0, 0)


def line(ph_id, day, price, base=1.0, qty=1, product_id=1, loaded_at=LOAD, store=1):
    """One sales line; ``day`` is a date or an offset in days from ``BASE_DAY``."""
    if isinstance(day, int):
        day = BASE_DAY + dt.timedelta(days=day)
    return (ph_id, day, None if price is None else float(price), None if base is None else float(base),
            qty, store, product_id, 1, 1, loaded_at)


def sales(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_HISTORY)


def products(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCT)


def series(spark, name, prices, volumes, start=BASE_DAY):
    """Daily demand rows for one product: consecutive days from ``start``."""
    rows = [(name, start + dt.timedelta(days=i), float(p), float(v))
            for i, (p, v) in enumerate(zip(prices, volumes))]
    return spark.createDataFrame(rows, "product_name string, date date, price double, sales_amount double")


def lines_for_series(product_id, prices, volumes, first_id=1, start_offset=0):
    """Sales lines giving one product the daily (price, volume) series, one line per day."""
    return [line(first_id + i, start_offset + i, p, 1.0, int(v), product_id)
            for i, (p, v) in enumerate(zip(prices, volumes))]


def demand_lines(n_days, first_id=100, product_id=1, loaded_at=LOAD):
    """One line a day at three alternating prices, with volumes that fall as the price rises."""
    return [line(first_id + i, i, 10 + i % 3, 1.0, 9 - i % 3 * 2 + i % 2, product_id, loaded_at) for i in range(n_days)]
