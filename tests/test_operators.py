"""Edge cases of the operators on small tables built here (all rows are
made up for the tests)."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.functions import expr
from storelens.functions.positions import ntile_of, with_position
from storelens.sources.tables import read_table
from storelens.operators import anomaly, churn, funnel, ml, stats, warehouse

D = dt.date
T = dt.datetime


def test_capitalize_and_dates(spark):
    df = spark.createDataFrame([("  retail\t", "2024-01-05"), ("RETAIL", "2024/01/05"),
                                (None, ""), ("wholesale", "05/01/2024")], "s string, d string")
    rows = df.select(expr.capitalize("s"), expr.parse_loose_date("d")).collect()
    assert [r[0] for r in rows] == ["Retail", "Retail", None, "Wholesale"]
    assert [r[1] for r in rows] == [D(2024, 1, 5), D(2024, 1, 5), None, None]


def test_status_match_trims_and_ignores_case(spark):
    df = spark.createDataFrame([("Returned",), ("RETURNED ",), (" returned\t",), ("Return",),
                                (None,)], "status string")
    got = [r[0] for r in df.select(expr.flag(expr.status_is("status", "returned"))).collect()]
    assert got == [1, 1, 1, 0, 0]


def test_rounding_modes(spark):
    df = spark.createDataFrame([(2.675,), (2.665,), (-2.675,)], "x double")
    rows = df.select(expr.half_up("x", 2), expr.half_even("x", 2)).collect()
    assert [r[0] for r in rows] == [2.68, 2.67, -2.68]
    assert [r[1] for r in rows] == [2.68, 2.66, -2.68]


def _sessions(spark):
    # Made-up sessions, including a tracking glitch and a repeated row.
    rows = [
        ("s1", 1, D(2024, 1, 1), "Web", "Mobile", "A", 1, 1, 1, 1, 1),
        ("s2", None, D(2024, 1, 1), "Web", None, "A", 1, 0, 1, None, 1),
        ("s2", None, D(2024, 1, 1), "Web", None, "A", 1, 0, 1, None, 1),
        ("s3", 2, D(2024, 2, 1), "Email", "Desktop", "B", 1, 1, None, 1, 0),
        ("s4", 3, D(2024, 2, 3), "Email", "Desktop", "B", 0, 1, 1, 1, 1),
    ]
    return spark.createDataFrame(rows, "session_id string, user_id bigint, session_date date, "
                                 "channel string, device string, category string, visit int, "
                                 "product_view int, add_to_cart int, checkout int, purchase int")


def test_enforce_funnel_never_rises(spark):
    e = funnel.enforce_funnel(_sessions(spark)).orderBy("session_id").collect()
    assert len(e) == 4
    flags = [[r[c] for c in funnel.STAGE_COLS] for r in e]
    assert flags == [[1, 1, 1, 1, 1], [1, 0, 0, 0, 0], [1, 1, 0, 0, 0], [0, 0, 0, 0, 0]]
    summary = funnel.funnel_summary(funnel.enforce_funnel(_sessions(spark))).orderBy("stage_order")
    users = [r["users"] for r in summary.collect()]
    assert users == sorted(users, reverse=True)
    assert summary.first()["step_conversion"] == 100.0


def test_scd2_places_late_changes_by_time(spark):
    tracked = ", ".join(f"{c} string" if c not in ("credit_limit", "is_active") else
                        f"{c} {'bigint' if c == 'credit_limit' else 'boolean'}"
                        for c in warehouse.SCD_TRACKED)
    base = dict(full_name="Ana", email=None, city="X", state="S", country="C", segment="Retail",
                credit_limit=10, is_active=True)
    acc = spark.createDataFrame([(1, *base.values())], f"customer_id bigint, {tracked}")
    moved = {**base, "city": "Y"}
    back = {**base}
    ups = spark.createDataFrame([
        (12, 1, T(2024, 3, 1), *back.values()),     # arrives first, changes back to X later
        (11, 1, T(2024, 2, 1), *moved.values()),    # earlier change, arrives late
        (13, 1, T(2024, 4, 1), *back.values()),     # repeats the current values
        (14, 2, T(2024, 1, 1), *base.values()),     # customer without an extract row
    ], f"change_id bigint, customer_id bigint, changed_at timestamp_ntz, {tracked}")
    v = warehouse.customer_scd2_merge(acc, ups).orderBy("customer_id", "version").collect()
    c1 = [r for r in v if r["customer_id"] == 1]
    assert [r["city"] for r in c1] == ["X", "Y", "X"]
    assert [r["effective_start"] for r in c1] == [T(1900, 1, 1), T(2024, 2, 1), T(2024, 3, 1)]
    assert [r["effective_end"] for r in c1] == [T(2024, 2, 1), T(2024, 3, 1), None]
    assert [r["is_current"] for r in c1] == [False, False, True]
    c2 = [r for r in v if r["customer_id"] == 2]
    assert len(c2) == 1 and c2[0]["is_current"]
    # two different changes at one moment are two versions with keys of their own
    twice = ups.where("change_id = 11").union(ups.where("change_id = 12").withColumn("changed_at", F.lit(T(2024, 2, 1)).cast("timestamp_ntz")))
    keys = [r["customer_sk"] for r in warehouse.customer_scd2_merge(acc, twice).collect()]
    assert len(keys) == len(set(keys)) == 3


def test_products_keep_their_keys_after_they_leave_the_catalog(spark, data_dir):
    catalog = read_table(spark, f"{data_dir}/sf0.001", "catalog")
    ids = sorted(r[0] for r in catalog.select("product_id").distinct().collect())
    first = warehouse.build_product_dimension(catalog.where(F.col("product_id") != ids[0]))
    second = warehouse.build_product_dimension(catalog.where(F.col("product_id") != ids[-1]), first)
    before, after = ({r["product_id"]: r["product_sk"] for r in d.collect()} for d in (first, second))
    assert after == {**before, ids[0]: len(ids)}


def _series(spark, values, start=D(2024, 1, 1), step=1):
    rows = [("category", "A", "revenue", start + dt.timedelta(days=i * step), float(x))
            for i, x in enumerate(values)]
    return spark.createDataFrame(rows, "source string, segment string, metric string, "
                                       "date date, value double")


def test_zscore_needs_a_full_window(spark):
    vals = [10.0 + (i % 3) for i in range(30)] + [100.0]
    got = anomaly.zscore_anomalies(_series(spark, vals)).collect()
    assert len(got) == 1 and got[0]["direction"] == "spike" and got[0]["severity"] == "critical"
    assert anomaly.zscore_anomalies(_series(spark, vals[:10] + [100.0])).count() == 0


def test_trend_matches_a_straight_line(spark):
    vals = [2.0 * i + 5 for i in range(60)] + [400.0]
    got = anomaly.trend_anomalies(_series(spark, vals)).collect()
    assert len(got) == 1
    assert got[0]["expected"] == pytest.approx(125.0)


def test_weekly_series_labels_sundays_and_fills_gaps(spark):
    s = spark.createDataFrame([("category", "A", "orders", D(2024, 1, 3), 1.0),
                               ("category", "A", "orders", D(2024, 1, 7), 2.0),
                               ("category", "A", "orders", D(2024, 1, 22), 5.0)],
                              "source string, segment string, metric string, date date, value double")
    w = anomaly.weekly_series(s).orderBy("week_end").collect()
    assert [(r["week_end"], r["value"]) for r in w] == [
        (D(2024, 1, 7), 3.0), (D(2024, 1, 14), 0.0), (D(2024, 1, 21), 0.0), (D(2024, 1, 28), 5.0)]


def test_positions_and_ntile_match_windows(spark):
    df = spark.createDataFrame([(i, (i * 7) % 5) for i in range(23)], "k int, v int")
    pos = with_position(df, [F.col("v").desc(), F.col("k")], "p")
    n = pos.count()
    got = pos.withColumn("tile", ntile_of(F.col("p"), F.lit(n), 4)).select("k", "p", "tile")
    w = Window.orderBy(F.col("v").desc(), F.col("k"))
    ref = df.select("k", F.row_number().over(w).alias("p"), F.ntile(4).over(w).alias("tile"))
    assert sorted(got.collect()) == sorted(ref.collect())


def test_stratified_split_sizes(spark):
    df = spark.createDataFrame([(i, 1 if i % 7 == 0 else 0) for i in range(1, 1004)],
                               "customer_id bigint, churned int")
    s = ml.stratified_split(df, "customer_id", "churned").cache()
    n = df.count()
    assert s.where("in_holdout").count() == math.ceil(0.2 * n)
    for label, size in [(r[0], r[1]) for r in df.groupBy("churned").count().collect()]:
        h = s.where((F.col("churned") == label) & F.col("in_holdout")).count()
        assert abs(h - 0.2 * size) < 1
    again = ml.stratified_split(df, "customer_id", "churned")
    assert sorted(s.collect()) == sorted(again.collect())


def test_auc_matches_pairwise_count(spark):
    # Made-up scores with ties across classes.
    rows = [(i, y, True, p, 0) for i, (y, p) in enumerate(
        [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.4), (1, 0.4), (0, 0.1), (0, 0.7), (1, 0.95)])]
    scored = spark.createDataFrame(rows, "customer_id long, churned int, in_holdout boolean, "
                                         "churn_probability double, predicted int")
    pos = [p for _, y, _, p, _ in rows if y == 1]
    neg = [p for _, y, _, p, _ in rows if y == 0]
    brute = sum(1.0 if a > b else 0.5 if a == b else 0.0
                for a, b in itertools.product(pos, neg)) / (len(pos) * len(neg))
    assert ml.roc_auc(scored).first()["auc"] == pytest.approx(brute)
    curve = ml.roc_curve(scored).orderBy(F.col("threshold").desc()).collect()
    assert (curve[0]["fpr"], curve[0]["tpr"]) == (0.0, 0.0)
    assert (curve[-1]["fpr"], curve[-1]["tpr"]) == (1.0, 1.0)


def test_worklist_rank_counts_higher_scores(spark):
    from decimal import Decimal

    rows = [(i, "Basic", "N", 1.0, 1, 1, 1.0, 1, 1, 1, Decimal(str(s)), seg) for i, (s, seg) in enumerate(
        [(0.6, "High Risk"), (0.6, "High Risk"), (0.35, "Medium Risk"), (0.9, "High Risk"),
         (0.1, "Low Risk")])]
    scored = spark.createDataFrame(rows, "customer_id long, plan string, region string, "
                                   "tenure_months double, days_since_last_order int, "
                                   "total_orders long, total_spent double, support_calls int, "
                                   "late_payments int, complaints_6m int, churn_score decimal(3,2), "
                                   "risk_segment string")
    ranks = {r["customer_id"]: r["risk_rank"] for r in churn.retention_worklist(scored).collect()}
    assert ranks == {3: 1, 0: 2, 1: 2, 2: 4}


def test_correlation_and_histogram_edges(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (None, 1.0, 5.0)],
                               "a double, b double, c double")
    corr = {(r[0], r[1]): r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr[("a", "a")]["correlation"] == 1.0
    assert corr[("a", "c")]["correlation"] is None
    assert corr[("a", "b")]["pairs"] == 3
    h = stats.histogram(df, ["c", "a"], bins=4).collect()
    c_rows = sorted([r for r in h if r["column_name"] == "c"], key=lambda r: r["bin"])
    assert sum(r["count"] for r in c_rows) == 4 and len(c_rows) == 4
    assert c_rows[0]["bin_start"] == 4.5
    a_rows = sorted([r for r in h if r["column_name"] == "a"], key=lambda r: r["bin"])
    assert [r["count"] for r in a_rows] == [1, 0, 1, 1]


def test_polynomial_trend_recovers_a_quadratic(spark):
    df = spark.createDataFrame([(float(x), 3.0 - 2.0 * x + 0.5 * x * x) for x in range(10, 30)],
                               "age double, v double")
    r = stats.polynomial_trend(df, "age", "v", points=5).orderBy("point_index").collect()
    assert r[0]["c0"] == pytest.approx(3.0) and r[0]["c1"] == pytest.approx(-2.0)
    assert r[0]["c2"] == pytest.approx(0.5)
    assert r[0]["x"] == 10.0 and r[-1]["x"] == 29.0


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 2, 3, 7, 8, 8, 9, 20]], "likes double")
    r = stats.density_curve(df, "likes", points=400).orderBy("point_index").collect()
    step = r[1]["x"] - r[0]["x"]
    assert sum(p["density"] for p in r) * step == pytest.approx(1.0, abs=0.01)


def test_rank_helper_matches_sql_rank(spark):
    from storelens.functions.positions import with_rank

    # Made-up groups with ties and NULL values.
    rows = [(i, ["a", "b", None][i % 3], [5.0, 3.0, None, 5.0, 1.0][i % 5]) for i in range(40)]
    df = spark.createDataFrame(rows, "k int, g string, v double")
    for nulls_first in (True, False):
        got = with_rank(df, "v", "k", "r", ["g"], nulls_first=nulls_first).select("k", "r")
        order = F.col("v").desc_nulls_first() if nulls_first else F.col("v").desc_nulls_last()
        ref = df.select("k", F.rank().over(Window.partitionBy("g").orderBy(order)).alias("r"))
        assert sorted(got.collect()) == sorted(ref.collect())
        got = with_rank(df, "v", "k", "r", nulls_first=nulls_first).select("k", "r")
        ref = df.select("k", F.rank().over(Window.orderBy(order)).alias("r"))
        assert sorted(got.collect()) == sorted(ref.collect())


def test_spread_join_deals_a_heavy_key_to_many_tasks(spark):
    from storelens.operators.joins import spread_join

    facts = spark.range(20_000).selectExpr("id", "if(id % 3 > 0, 1, id) as k", "cast(null as int) as none")
    names = spark.createDataFrame([(1, "one"), (3, "three"), (5, "five"), (None, "none")], "k long, name string")
    for how in ("inner", "left"):
        got = spread_join(facts, names, "k", ["id"], how)
        want = facts.join(names, "k", how)
        assert sorted(map(repr, got.select(want.columns).collect())) == sorted(map(repr, want.collect()))
    held = {c: spark.conf.get(c) for c in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = spread_join(facts, names, "k", ["id"])
        largest = joined.where("k = 1").groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        for c, v in held.items():
            spark.conf.set(c, v)
    assert largest < 13_334 / 2


def test_steady_demand_is_forecast_as_it_was(spark):
    from storelens.operators.products import restock_forecast

    start = dt.date(2024, 1, 1)
    rows = [(p, start + dt.timedelta(i), u) for i in range(140) for p, u in ((1, 3), (2, 1)) if p == 1 or i % 7 == 0]
    rows += [(9, start + dt.timedelta(139), 50)]  # not in the catalog
    demand = spark.createDataFrame(rows, "product_id long, day date, units long")
    catalog = spark.createDataFrame([(1, 80), (1, 80), (2, 100), (3, 5)], "product_id long, stock_qty int")
    got = {r.product_id: r for r in restock_forecast(demand, catalog, start + dt.timedelta(139)).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].units_28d == 84 and got[1].backtest_units == pytest.approx(84) and got[1].shortfall == pytest.approx(4)
    assert got[2].units_28d == 4 and got[2].forecast_units == pytest.approx(4) and got[2].shortfall == 0
    assert tuple(got[3])[2:] == (0, 0.0, 0.0, 0.0)
    assert restock_forecast(demand.limit(0), catalog, None).agg(F.sum("forecast_units")).first()[0] == 0


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_the_last_weeks(spark, data_dir, size):
    from storelens.plans.products import restock_forecast_run
    from storelens.operators.products import daily_demand

    folder = os.path.join(data_dir, size)
    got = restock_forecast_run(spark, folder)
    lines = read_table(spark, folder, "order_lines")
    last = lines.agg(F.max("order_ts").cast("date")).first()[0]
    past = daily_demand(lines).where((F.datediff(F.lit(last), "day") >= 28) & (F.datediff(F.lit(last), "day") < 56)) \
        .groupBy("product_id").agg(F.sum("units").alias("past"))
    ours, repeated, sold = got.join(past, "product_id", "left").agg(
        F.sum(F.abs(F.col("backtest_units") - F.col("units_28d"))),
        F.sum(F.abs(F.coalesce("past", F.lit(0)) - F.col("units_28d"))), F.sum("units_28d")).first()
    assert ours < 0.9 * min(repeated, sold)


@pytest.mark.parametrize("direct", [0, 50_000])
def test_exact_percentile_equals_spark(spark, monkeypatch, direct):
    from storelens.functions import quantiles

    monkeypatch.setattr(quantiles, "DIRECT", direct)
    monkeypatch.setattr(quantiles, "BUCKETS", 64)
    columns = {"even": "id", "ties": "id % 3", "tail": "pow(2.0, id % 900)", "mixed": "if(id % 2 = 0, -id * 1e-9, id * 1e12)",
               "gaps": "if(id % 5 = 0, null, id)", "same": "7", "none": "cast(null as double)"}
    df = spark.range(1_001).selectExpr(*(f"cast({e} as double) as {c}" for c, e in columns.items()))
    for c in columns if direct else ("ties", "mixed"):
        for q in (0.0, 0.337, 1.0) if c == "even" else (0.9,):
            want = df.agg(F.percentile(c, q)).first()[0]
            assert quantiles.exact_percentile(df, c, q) == (pytest.approx(want, rel=1e-12) if want is not None else None), (c, q)


def test_density_from_cells_equals_the_direct_sum(spark):
    values = [math.exp(i % 97 / 12) + i % 13 for i in range(900)] + [9_000.0] * 3
    n, mean = len(values), sum(values) / len(values)
    h = math.sqrt(sum((v - mean) ** 2 for v in values) / (n - 1)) * n ** -0.2
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
    got = stats.density_curve(df, "v", 50).collect()
    assert len(got) == 50
    for r in got:
        want = sum(math.exp(-((r.x - v) / h) ** 2 / 2) for v in values) / (n * h * math.sqrt(2 * math.pi))
        assert r.density == pytest.approx(want, rel=1e-9, abs=1e-16)
    for flat in (df.where("v = 9000"), df.where("v is null")):
        assert {r.density for r in stats.density_curve(flat, "v", 5).collect()} <= {None}
