"""Product jobs over the raw sources in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import products
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def cross_sell_run(spark: SparkSession, root: str, companions: int = products.COMPANIONS) -> DataFrame:
    """Store the baskets, then the best companions of every product; return these."""
    baskets = stored(products.baskets(Sources(spark, root).order_lines), root, "products", "baskets")
    return stored(products.cross_sell(baskets, companions), root, "products", "companions")


def restock_forecast_run(spark: SparkSession, root: str) -> DataFrame:
    """Store and return every product's forecast and missing stock."""
    s = Sources(spark, root)
    demand = stored(products.daily_demand(s.order_lines), root, "products", "daily_demand")
    last = s.order_lines.agg(F.max("order_ts").cast("date")).first()[0]
    return stored(products.restock_forecast(demand, s.catalog, last), root, "products", "forecasts")
