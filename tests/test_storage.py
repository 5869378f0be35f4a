"""Round trips of the writing jobs, each in a fresh temporary folder."""

from __future__ import annotations

import datetime as dt
import os

from shelfprice import schemas
from shelfprice.sources import files
from shelfprice.sources.files import load_category_csv
from tests.builders import LOAD, line, sales as sales_df

RUN = dt.date(2023, 6, 1)


def _prices(spark):
    return spark.createDataFrame(
        [("0042", RUN, 10.5, 10.5, True, 5, None), ("abc", RUN, 7.25, 7.0, True, 4, None),
         ("99", RUN, None, None, None, 2, "too_few_days")],
        schemas.PRICE_RESULT)


def _history(spark):
    return spark.createDataFrame([(7, dt.date(2023, 5, 25), 3.5, 42), (9, RUN, 1.0, 5)],
                                 schemas.PRICE_PREDICTION_HISTORY)


def test_category_csv_keeps_leading_zeros_and_reads_null(spark, tmp_path):
    path = tmp_path / "cat.csv"
    path.write_text("category_id,parent,child\n1,0100,NULL\n2,0200,0100\n")
    rows = load_category_csv(spark, str(path)).orderBy("category_id").collect()
    assert [tuple(r) for r in rows] == [(1, "0100", None), (2, "0200", "0100")]


def _raw_lines(spark):
    later = LOAD + dt.timedelta(days=2)
    return sales_df(spark, [line(1, 0, 10), line(1, 0, 10), line(2, 1, 11, product_id=99),
                            line(3, 2, 12), line(3, 2, 13, loaded_at=later), line(4, 3, 9, product_id=None)])


def test_partitioned_write_spreads_dates_over_session_tasks(spark, tmp_path):
    # Forty small dates: adaptive coalescing would fold them into one writing task.
    rows = sales_df(spark, [line(i, i % 40, 1.0, 1.0, 1, product_id=i % 3 + 1) for i in range(400)])
    arranged = files._balanced(rows, "date")
    assert arranged.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = str(tmp_path / "lines")
    files.overwrite_partitions(rows, path, "date")
    back = spark.read.parquet(path)
    assert back.count() == 400
    assert back.select("date").distinct().count() == 40
