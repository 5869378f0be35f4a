"""The grouped Poisson fit agrees with MLlib's single-model GLM on the same points."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import functions as F

from shelfprice.operators import demand
from tests.builders import series

CASES = [
    ([10, 11, 12, 13, 14, 15], [100, 97, 88, 86, 70, 69]),
    ([95, 99, 101, 104, 110, 97, 103], [41, 38, 37, 33, 30, 40, 35]),
]


@pytest.mark.parametrize("prices,volumes", CASES)
def test_matches_mllib(spark, prices, volumes):
    daily = series(spark, "p", prices, volumes)
    ours = demand.fit_poisson(daily.withColumn("is_train", F.lit(True))).collect()[0]
    data = VectorAssembler(inputCols=["price"], outputCol="features").transform(daily)
    glm = GeneralizedLinearRegression(family="poisson", link="identity", regParam=0.3, maxIter=10,
                                      labelCol="sales_amount", featuresCol="features")
    model = glm.fit(data)
    assert ours.slope == pytest.approx(model.coefficients[0], rel=1e-6)
    assert ours.intercept == pytest.approx(model.intercept, rel=1e-6)
    se = model.summary.coefficientStandardErrors
    assert ours.slope_se == pytest.approx(se[0], rel=1e-5)
    assert ours.intercept_se == pytest.approx(se[1], rel=1e-5)


def test_split_is_repeatable_and_about_seventy_percent(spark):
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(400)]
    df = spark.createDataFrame([("p", d, 1.0, 1.0) for d in days],
                               "product_name string, date date, price double, sales_amount double")
    a = {r.date: r.is_train for r in demand.train_split(df, 3).collect()}
    b = {r.date: r.is_train for r in demand.train_split(df.repartition(7).orderBy(F.rand(1)), 3).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.6 < share < 0.8
    other = {r.date: r.is_train for r in demand.train_split(df, 4).collect()}
    assert other != a
