"""Credit of won customers for the campaigns on their way."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.positions import with_position

START, WON, LOST = -1, -2, -3   # states beside the campaigns


def journeys(ad_clicks: DataFrame, order_lines: DataFrame) -> DataFrame:
    """``customer_id, campaign_id, won, place``: every touch before the first
    order, or every touch of customers who never ordered, in order of time.

    ``place`` counts over all customers, so a customer's touches are neighbours
    and a busy one is spread over tasks like any others.
    """
    first = order_lines.groupBy("customer_id").agg(F.min("order_ts").alias("first"))
    touches = ad_clicks.where("customer_id is not null and campaign_id is not null").select(
        "click_id", "customer_id", "campaign_id", "clicked_at").distinct()
    counted = touches.join(first, "customer_id", "left").where("first is null or clicked_at < first")
    return with_position(counted, [F.col("customer_id"), F.col("clicked_at"), F.col("click_id")], "place").select(
        "customer_id", "campaign_id", F.col("first").isNotNull().alias("won"), "place")


def steps(touches: DataFrame) -> DataFrame:
    """``before, after, n``: how often one state follows another."""
    previous = touches.select((F.col("place") + 1).alias("place"), F.col("customer_id").alias("who"), F.col("campaign_id").alias("from"))
    inner = touches.join(previous, "place", "left").select(
        F.when(F.col("who") == F.col("customer_id"), F.col("from")).otherwise(F.lit(START)).alias("before"), F.col("campaign_id").alias("after"))
    last = touches.groupBy("customer_id").agg(F.max_by("campaign_id", "place").alias("before"), F.max("won").alias("won")).select(
        "before", F.when(F.col("won"), F.lit(WON)).otherwise(F.lit(LOST)).cast("long").alias("after"))
    return inner.union(last).groupBy("before", "after").agg(F.count("*").alias("n"))


def removal_effects(counts: list[tuple[int, int, int]]) -> tuple[float, dict[int, float]]:
    """Won journeys, and for each campaign the share of them that would be lost without it."""
    campaigns = sorted({s for before, after, _ in counts for s in (before, after) if s >= 0})
    place = {c: i + 1 for i, c in enumerate(campaigns)} | {START: 0}
    move, win = np.zeros((len(place),) * 2), np.zeros(len(place))
    for before, after, n in counts:
        if after == WON:
            win[place[before]] += n
        elif after != LOST:
            move[place[before], place[after]] += n
    won, leaving = win.sum(), np.zeros(len(place))
    for before, _, n in counts:
        leaving[place[before]] += n
    move, win = move / np.maximum(leaving, 1)[:, None], win / np.maximum(leaving, 1)

    def chance(without: int | None = None) -> float:
        keep = np.array([i for i in range(len(place)) if i != without])
        return float(np.linalg.solve(np.eye(len(keep)) - move[np.ix_(keep, keep)], win[keep])[0])

    whole = chance()
    return won, {c: 1 - chance(place[c]) / whole for c in campaigns} if won else {}


def campaign_credit(touches: DataFrame) -> DataFrame:
    """Per campaign its touches and journeys, what would be lost without it,
    and its share of the won customers. Only the counts of steps between
    campaigns reach the driver."""
    won, effects = removal_effects([(r["before"], r["after"], r["n"]) for r in steps(touches).collect()])
    total = sum(effects.values())
    rows = [(c, float(e), float(won * e / total)) for c, e in effects.items()]
    credit = touches.sparkSession.createDataFrame(rows, "campaign_id long, removal_effect double, credited_customers double")
    seen = touches.groupBy("campaign_id", "customer_id").agg(F.count("*").alias("n")).groupBy("campaign_id").agg(
        F.sum("n").alias("touches"), F.count("*").alias("journeys"))
    return seen.join(credit, "campaign_id", "left").select("campaign_id", "touches", "journeys", "removal_effect", "credited_customers")
