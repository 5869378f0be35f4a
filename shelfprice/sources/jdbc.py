"""Relational-database source and sink through Spark's JDBC data source.

Connection details (URL, user, password, driver) always come from the caller's
options; nothing here names a server or a credential.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice import schemas
from shelfprice.functions import dates

WINDOW_QUERY = """
SELECT ph.ph_id, ph.date, ph.price, ph.sales_qty_base, ph.sales_qty, ph.store_location_id,
       ph.product_id, ph.store_location_geo_clust, ph.product_cluster_id, ph.loaded_at,
       p.product_name
FROM price_history ph
JOIN product p ON ph.product_id = p.product_id
WHERE ph.date >= DATE '{lo}' AND ph.date < DATE '{hi}'
""".strip()


def _typed(df: DataFrame) -> DataFrame:
    """Cast whatever types the database reports to the declared ones."""
    wanted = {f.name: f.dataType for f in schemas.PRICE_HISTORY.fields}
    wanted["product_name"] = schemas.PRODUCT["product_name"].dataType
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[name]).cast(t).alias(name) for name, t in wanted.items()])


def jdbc_sales_scan(spark: SparkSession, url: str, as_of: dt.date | str, options: dict | None = None,
                    num_partitions: int = 8) -> DataFrame:
    """A run's window of sales lines joined to product names, read from a database.

    The database applies the date range and the join. The read is split into
    ``num_partitions`` parallel ranges of ``ph_id``; the range bounds come from one
    small ``min/max`` query against the same window.
    """
    lo, hi = dates.window_bounds(as_of)
    query = WINDOW_QUERY.format(lo=lo.isoformat(), hi=hi.isoformat())
    opts = dict(options or {})
    bounds = (spark.read.format("jdbc").options(**opts).option("url", url)
              .option("query", f"SELECT MIN(ph_id) AS lo, MAX(ph_id) AS hi FROM ({query}) w").load().first())
    lo_id, hi_id = (bounds[0], bounds[1]) if bounds is not None else (None, None)
    reader = spark.read.format("jdbc").options(**opts).option("url", url)
    if lo_id is None:
        df = reader.option("query", query).load()
    else:
        df = (reader.option("dbtable", f"({query}) w")
              .option("partitionColumn", "ph_id").option("lowerBound", str(lo_id))
              .option("upperBound", str(int(hi_id) + 1)).option("numPartitions", str(num_partitions))
              .load())
    return _typed(df)


def jdbc_append_predictions(rows: DataFrame, url: str, table: str = "price_prediction_history",
                            options: dict | None = None) -> None:
    """Append legacy prediction rows ``(pph_id, date, price, product_id)`` to a database table.

    Names are carried as bound values by the JDBC writer, so quotes in them are data.
    """
    (rows.select("pph_id", "date", F.col("price").cast("float"), "product_id")
     .write.format("jdbc").options(**(options or {})).option("url", url).option("dbtable", table)
     .mode("append").save())


def jdbc_read_table(spark: SparkSession, url: str, table: str, options: dict | None = None) -> DataFrame:
    """Read a whole table through the JDBC source."""
    return spark.read.format("jdbc").options(**(options or {})).option("url", url).option("dbtable", table).load()
