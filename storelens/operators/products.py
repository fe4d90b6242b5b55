"""Products bought together, and the stock that the next weeks need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expr import ratio, status_is
from storelens.operators.base import distinct_lines

COMPANIONS = 5
HORIZON = 28             # days
HALF_LIFE = 224          # days after which demand counts half
SEASON = (0.5, 2.0)      # least and greatest correction by last year's season
YEAR = 364               # whole weeks, so that weekdays fall together


def baskets(order_lines: DataFrame) -> DataFrame:
    """``order_id, products``: the distinct products of each order, sorted."""
    return order_lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))


def cross_sell(orders: DataFrame, companions: int = COMPANIONS) -> DataFrame:
    """For every product the products most often in the same basket.

    Each pair of a basket is counted once, within the tasks first. Then both
    directions are ranked: most common baskets, then the rarer companion, then
    the lower id. A popular product has one row per companion there, and tasks
    drop all but the best before they pass any on.
    """
    single = orders.select(F.explode("products").alias("product_id"))
    held = single.groupBy("product_id").agg(F.count("*").alias("held"))
    pairs = (orders.where(F.size("products") > 1).select("products", F.posexplode("products").alias("at", "a"))
             .select("a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("orders_together")))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("companion_id")),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("companion_id")))).alias("p"),
                        "orders_together").select("p.*", "orders_together")
    best = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "companion_held", "companion_id")
    top = (both.join(held.select(F.col("product_id").alias("companion_id"), F.col("held").alias("companion_held")), "companion_id")
           .withColumn("companion_rank", F.row_number().over(best)).where(F.col("companion_rank") <= companions))
    total = orders.agg(F.count("*").alias("all"))
    confidence = ratio("orders_together", "held")
    return top.join(held, "product_id").crossJoin(F.broadcast(total)).select(
        "product_id", "companion_id", "companion_rank", "orders_together", confidence.alias("confidence"),
        (confidence / ratio("companion_held", "all")).alias("lift"))


def daily_demand(order_lines: DataFrame) -> DataFrame:
    """``product_id, day, units`` of distinct lines that weren't cancelled."""
    lines = distinct_lines(order_lines, ["product_id", "order_ts", "quantity", "status"])
    return lines.where(~status_is("status", "cancelled")).groupBy(
        "product_id", F.col("order_ts").cast("date").alias("day")).agg(F.sum("quantity").alias("units"))


class Forecast:
    """Demand of each product in the days after ``last``, as one weighted sum.

    The level is the product's mean daily demand, recent weeks counting more.
    Two corrections come from the sales of all products together, one number
    per day: what the same season brought a year ago against the level before
    it, and the weekdays that the horizon holds.
    """

    def __init__(self, totals: dict[dt.date, float], last: dt.date, horizon: int = HORIZON):
        self.last, self.horizon = last, horizon
        first = min(totals, default=last)
        self.days = max(0, (last - first).days + 1)
        self.weight = sum(self._decay(age) for age in range(self.days))
        ago = last - dt.timedelta(YEAR)
        history = (ago - first).days + 1
        self.season = 1.0
        if history >= 2 * horizon:
            sold = lambda day: totals.get(day, 0)
            level = sum(sold(ago - dt.timedelta(i)) * self._decay(i) for i in range(history)) / sum(map(self._decay, range(history)))
            after = sum(sold(ago + dt.timedelta(i)) for i in range(1, horizon + 1)) / horizon
            self.season = min(SEASON[1], max(SEASON[0], after / level)) if level else 1.0
        by_weekday = [0.0] * 7
        for day, units in totals.items():
            if (last - day).days in range(self.days // 7 * 7):
                by_weekday[day.weekday()] += units
        ahead = [(last + dt.timedelta(i)).weekday() for i in range(1, horizon % 7 + 1)]
        mean = sum(by_weekday) / 7
        self.in_days = horizon // 7 * 7 + sum(by_weekday[d] / mean if mean else 1.0 for d in ahead)

    @staticmethod
    def _decay(age: int) -> float:
        return 0.5 ** (age // 7 * 7 / HALF_LIFE)

    def units(self) -> Column:
        """Aggregate over the daily demand of a product."""
        age = F.datediff(F.lit(self.last), "day")
        decay = F.pow(F.lit(0.5), F.floor(age / 7) * 7 / F.lit(float(HALF_LIFE)))
        scale = self.season * self.in_days / self.weight if self.weight else 0.0
        return F.greatest(F.lit(0.0), F.coalesce(F.sum(F.when(age >= 0, F.col("units") * decay)), F.lit(0.0)) * scale)


def restock_forecast(demand: DataFrame, catalog: DataFrame, last: dt.date | None, horizon: int = HORIZON) -> DataFrame:
    """One row per catalog product: recent demand, what a forecast made before
    it would have said, the forecast for the next ``horizon`` days and the
    units missing from stock. ``last`` is the last day with orders."""
    stock = catalog.groupBy("product_id").agg(F.max("stock_qty").alias("stock_qty"))
    last = last or dt.date(1970, 1, 1)
    totals = {r["day"]: float(r["units"] or 0) for r in demand.groupBy("day").agg(F.sum("units").alias("units")).collect()}
    before = last - dt.timedelta(horizon)
    past = Forecast({d: u for d, u in totals.items() if d <= before}, before, horizon)
    recent = F.sum(F.when(F.col("day") > F.lit(before), F.col("units")))
    sold = demand.groupBy("product_id").agg(
        recent.alias("recent"), past.units().alias("backtest"), Forecast(totals, last, horizon).units().alias("forecast"))
    forecast = F.coalesce("forecast", F.lit(0.0))
    return stock.join(sold, "product_id", "left").select(
        "product_id", "stock_qty", F.coalesce("recent", F.lit(0)).cast("long").alias("units_28d"),
        F.coalesce("backtest", F.lit(0.0)).alias("backtest_units"), forecast.alias("forecast_units"),
        F.greatest(F.lit(0.0), forecast - F.col("stock_qty")).alias("shortfall"))
