"""Daily anomaly detection over sales, support and marketing series.

All monitored metrics live in one long table ``(source, segment, metric,
date, value)``. Each detector is a window query partitioned by series
(``source, segment, metric``) and ordered by date, so every series is
scored in parallel in one pass; the raw tables are reduced to daily values
(partial + final aggregates) before any window runs. Lines are reduced per
(customer, date, order) before the join to the account extract, so a
customer holding a large share of all lines reaches the join as its orders.

Every detector emits the same finding layout: date, metric, segment,
method, actual, expected, deviation_pct, severity, direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expr import flag, half_even, line_value, status_is
from storelens.operators.joins import spread_join
from storelens.operators.base import distinct_lines
from storelens.operators.marketing import latest_reports

SERIES = ["source", "segment", "metric"]
SEVERITY_ORDER = ["critical", "warning", "info"]
METHOD_ORDER = ["Z-Score", "IQR Fence", "WoW Change", "Trend Deviation"]
FINDING_COLS = ["date", "metric", "segment", "method", "actual", "expected", "deviation_pct",
                "severity", "direction"]

# Detector plan: (source, metrics, detectors).
DEFAULT_PLAN = [
    ("category", ["revenue", "orders", "returns"], ["zscore", "wow", "trend"]),
    ("region", ["revenue", "orders"], ["zscore"]),
    ("support", ["tickets_opened", "csat_score", "escalations"], ["zscore", "iqr"]),
    ("marketing", ["conversions", "roas", "cpc"], ["zscore", "wow"]),
]


# --------------------------------------------------------------------------- series

def _long(df: DataFrame, source: str, segment: Column, metrics: list[str]) -> DataFrame:
    stack = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                      for m in metrics])
    return (df.select(F.lit(source).alias("source"), segment.alias("segment"), "date",
                      F.explode(stack).alias("m"))
            .select("source", "segment", "m.metric", "date", "m.value")
            .where(F.col("value").isNotNull()))


def sales_daily_orders(order_lines: DataFrame) -> DataFrame:
    """Per (customer, date, order, category): revenue and a returned flag."""
    x = distinct_lines(order_lines, ["customer_id", "order_ts", "category", "quantity",
                                     "unit_price", "discount_pct", "status"]).withColumn("date", F.col("order_ts").cast("date"))
    return x.groupBy("customer_id", "date", "order_id", "category").agg(
        F.sum(line_value()).alias("revenue"),
        F.max(flag(status_is("status", "returned"))).alias("returned"))


def category_series(order_lines: DataFrame) -> DataFrame:
    o = sales_daily_orders(order_lines)
    g = o.groupBy("category", "date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct(F.when(F.col("returned") == 1, F.col("order_id"))).alias("returns"))
    return _long(g.where(F.col("category").isNotNull()), "category", F.col("category"),
                 ["revenue", "orders", "returns"])


def region_series(order_lines: DataFrame, accounts_latest: DataFrame) -> DataFrame:
    o = (sales_daily_orders(order_lines).groupBy("customer_id", "date", "order_id")
         .agg(F.sum("revenue").alias("revenue")))
    geo = accounts_latest.where(F.col("region").isNotNull()).select("customer_id", "region")
    g = spread_join(o, geo, "customer_id", ["order_id"], counted=order_lines).groupBy("region", "date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"),
        F.countDistinct("order_id").alias("orders"))
    return _long(g, "region", F.concat(F.lit("Region: "), F.col("region")), ["revenue", "orders"])


def support_series(support_tickets: DataFrame) -> DataFrame:
    g = support_tickets.groupBy(F.col("opened_at").cast("date").alias("date")).agg(
        F.count("*").alias("tickets_opened"),
        F.count_if(F.col("escalated")).alias("escalations"),
        F.avg("csat_score").alias("csat_score"))
    return _long(g, "support", F.lit("Support"), ["tickets_opened", "escalations", "csat_score"])


def marketing_daily(campaign_days: DataFrame) -> DataFrame:
    d = latest_reports(campaign_days)
    g = d.groupBy(F.col("day").alias("date")).agg(
        F.sum("conversions").alias("conversions"),
        F.sum(F.col("revenue").cast("decimal(20,2)")).alias("_rev"),
        F.sum(F.col("ad_spend").cast("decimal(20,2)")).alias("_spend"),
        F.sum("clicks").alias("_clicks"))
    return g.select("date", "conversions",
                    F.when(F.col("_spend") != 0, F.col("_rev").cast("double") /
                           F.col("_spend").cast("double")).alias("roas"),
                    (F.col("_spend").cast("double") / F.greatest(F.col("_clicks"), F.lit(1)))
                    .alias("cpc"))


def marketing_series(campaign_days: DataFrame) -> DataFrame:
    return _long(marketing_daily(campaign_days), "marketing", F.lit("Marketing"),
                 ["conversions", "roas", "cpc"])


def metric_series(order_lines: DataFrame, accounts_latest: DataFrame, support_tickets: DataFrame,
                  campaign_days: DataFrame) -> DataFrame:
    return (category_series(order_lines)
            .unionByName(region_series(order_lines, accounts_latest))
            .unionByName(support_series(support_tickets))
            .unionByName(marketing_series(campaign_days)))


# --------------------------------------------------------------------------- detectors

def classify(df: DataFrame, method: str) -> DataFrame:
    """Round the figures and label severity and direction from the unrounded
    deviation: critical at 40 %, warning at 20 %, spike when positive."""
    dev = F.col("_dev")
    a = F.abs(dev)
    return df.select(
        "date", "metric", "segment", F.lit(method).alias("method"),
        half_even("value", 2).alias("actual"), half_even("_exp", 2).alias("expected"),
        half_even(dev, 1).alias("deviation_pct"),
        F.when(a >= 40, "critical").when(a >= 20, "warning").otherwise("info").alias("severity"),
        F.when(dev > 0, "spike").otherwise("drop").alias("direction"),
        "source")


def _w() -> Window:
    return Window.partitionBy(*SERIES).orderBy("date")


def zscore_anomalies(series: DataFrame, window: int = 30, threshold: float = 3.2) -> DataFrame:
    frame = _w().rowsBetween(-window, -1)
    x = series.select("*", F.avg("value").over(frame).alias("_mu"),
                      F.stddev_samp("value").over(frame).alias("_sd"),
                      F.count("value").over(frame).alias("_n"))
    x = x.where((F.col("_n") == window) & (F.col("_sd") != 0) & (F.col("_mu") != 0))
    x = x.where(F.abs(F.col("value") - F.col("_mu")) / F.col("_sd") >= threshold)
    x = x.withColumn("_exp", F.col("_mu")).withColumn(
        "_dev", (F.col("value") - F.col("_mu")) / F.col("_mu") * 100)
    return classify(x, "Z-Score")


def iqr_anomalies(series: DataFrame, k: float = 3.0) -> DataFrame:
    q = series.groupBy(*SERIES).agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"))
    x = series.join(F.broadcast(q), SERIES)
    q1, med, q3 = F.col("_q")[0], F.col("_q")[1], F.col("_q")[2]
    iqr = q3 - q1
    x = x.where((med != 0) & ((F.col("value") < q1 - k * iqr) | (F.col("value") > q3 + k * iqr)))
    x = x.withColumn("_exp", med).withColumn("_dev", (F.col("value") - med) / med * 100)
    return classify(x, "IQR Fence")


def weekly_series(series: DataFrame) -> DataFrame:
    """Monday-Sunday sums labelled with the Sunday; every week between a
    series' first and last week appears, empty ones as 0."""
    wk = series.withColumn("week_end", F.date_add("date", 6 - F.weekday("date")))
    sums = wk.groupBy(*SERIES, "week_end").agg(F.sum("value").alias("value"))
    span = sums.groupBy(*SERIES).agg(F.min("week_end").alias("a"), F.max("week_end").alias("b"))
    spine = span.select(*SERIES, F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS")))
                        .alias("week_end"))
    return (spine.join(sums, SERIES + ["week_end"], "left")
            .select(*SERIES, "week_end", F.coalesce("value", F.lit(0.0)).alias("value")))


def wow_anomalies(series: DataFrame, threshold: float = 40.0) -> DataFrame:
    wk = weekly_series(series).withColumnRenamed("week_end", "date")
    prev = F.lag("value").over(_w())
    x = wk.withColumn("_exp", prev).where(F.col("_exp").isNotNull() & (F.col("_exp") != 0))
    x = x.withColumn("_dev", (F.col("value") - F.col("_exp")) / F.col("_exp") * 100)
    return classify(x.where(F.abs("_dev") >= threshold), "WoW Change")


def trend_anomalies(series: DataFrame, window: int = 60, threshold: float = 50.0) -> DataFrame:
    x = series.withColumn("_i", (F.row_number().over(_w()) - 1).cast("double"))
    frame = _w().rowsBetween(-window, -1)
    x = x.select("*", F.regr_slope("value", "_i").over(frame).alias("_b"),
                 F.regr_intercept("value", "_i").over(frame).alias("_a"),
                 F.count("value").over(frame).alias("_n"))
    x = x.withColumn("_exp", F.col("_a") + F.col("_b") * F.col("_i"))
    x = x.where((F.col("_n") == window) & (F.col("_exp") != 0))
    x = x.withColumn("_dev", (F.col("value") - F.col("_exp")) / F.abs(F.col("_exp")) * 100)
    return classify(x.where(F.abs("_dev") >= threshold), "Trend Deviation")


DETECTORS = {"zscore": zscore_anomalies, "iqr": iqr_anomalies, "wow": wow_anomalies,
             "trend": trend_anomalies}


def detect(series: DataFrame, plan: list[tuple[str, list[str], list[str]]] | None = None) -> DataFrame:
    """Run the plan: each detector makes one windowed pass over every series
    the plan assigns to it, all series in parallel."""
    plan = plan or DEFAULT_PLAN
    by_detector: dict[str, list[tuple[str, str]]] = {}
    for source, metrics, detectors in plan:
        for d in detectors:
            by_detector.setdefault(d, []).extend((source, m) for m in metrics)
    out = None
    for d, pairs in by_detector.items():
        cond = None
        for source, metric in pairs:
            c = (F.col("source") == source) & (F.col("metric") == metric)
            cond = c if cond is None else cond | c
        found = DETECTORS[d](series.where(cond))
        out = found if out is None else out.unionByName(found)
    return out


def dedup_anomalies(findings: DataFrame) -> DataFrame:
    """One finding per (date, metric, segment): most severe, then earliest detector."""
    sev = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    meth = F.array_position(F.array(*[F.lit(m) for m in METHOD_ORDER]), F.col("method"))
    w = Window.partitionBy("date", "metric", "segment").orderBy(sev, meth)
    return findings.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


# Sentence templates keyed by (metric, direction, severity); placeholders in braces.
TEMPLATES = [
    ("revenue", "spike", "critical", "{segment} revenue surged {deviation}% to {actual} on {date}, far above the expected {expected} ({method})."),
    ("revenue", "drop", "critical", "{segment} revenue collapsed {deviation}% to {actual} on {date} against an expected {expected} ({method})."),
    ("revenue", "spike", "warning", "{segment} revenue ran {deviation}% above normal on {date}: {actual} versus {expected} ({method})."),
    ("revenue", "drop", "warning", "{segment} revenue slipped {deviation}% below normal on {date}: {actual} versus {expected} ({method})."),
    ("orders", "spike", "critical", "{segment} order count jumped {deviation}% to {actual} on {date}; {expected} was expected ({method})."),
    ("orders", "drop", "critical", "{segment} order count fell {deviation}% to {actual} on {date}; {expected} was expected ({method})."),
    ("orders", "spike", "warning", "{segment} saw {deviation}% more orders than usual on {date} ({actual} versus {expected}, {method})."),
    ("orders", "drop", "warning", "{segment} saw {deviation}% fewer orders than usual on {date} ({actual} versus {expected}, {method})."),
    ("tickets_opened", "spike", "critical", "Support tickets spiked {deviation}% to {actual} on {date}; typical volume is {expected} ({method})."),
    ("tickets_opened", "drop", "critical", "Support tickets dropped {deviation}% to {actual} on {date}; typical volume is {expected} ({method})."),
    ("csat_score", "drop", "critical", "Customer satisfaction fell {deviation}% to {actual} on {date} against a usual {expected} ({method})."),
    ("roas", "drop", "critical", "Return on ad spend fell {deviation}% to {actual} in the week to {date}, down from {expected} ({method})."),
]
FALLBACK_TEMPLATE = "{segment} {metric} shows a {direction} of {deviation}% on {date}: {actual} against an expected {expected} ({method})."


def narrate_anomalies(findings: DataFrame) -> DataFrame:
    spark = findings.sparkSession
    t = spark.createDataFrame(TEMPLATES, "t_metric string, t_direction string, t_severity string, template string")
    key = F.regexp_replace(F.lower("metric"), r"\s+", "_")
    x = findings.withColumn("_key", key).join(
        F.broadcast(t),
        (F.col("_key") == F.col("t_metric")) & (F.col("direction") == F.col("t_direction")) &
        (F.col("severity") == F.col("t_severity")), "left")
    text = F.coalesce(F.col("template"), F.lit(FALLBACK_TEMPLATE))
    fills = {
        "{segment}": F.col("segment"),
        "{metric}": F.regexp_replace("metric", "_", " "),
        "{direction}": F.col("direction"),
        "{deviation}": F.coalesce(F.format_number(F.abs("deviation_pct"), 1), F.lit("n/a")),
        "{date}": F.date_format("date", "yyyy-MM-dd"),
        "{actual}": F.coalesce(F.format_number("actual", 2), F.lit("n/a")),
        "{expected}": F.coalesce(F.format_number("expected", 2), F.lit("n/a")),
        "{method}": F.col("method"),
    }
    for k, v in fills.items():
        text = F.replace(text, F.lit(k), v)
    return x.select(*FINDING_COLS, text.alias("narrative"))


def ordered_findings(narrated: DataFrame) -> DataFrame:
    sev = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_ORDER]), F.col("severity"))
    w = Window.orderBy(sev, F.col("date"), F.col("metric"), F.col("segment"))
    return narrated.withColumn("report_order", F.row_number().over(w))


def anomaly_run(series: DataFrame, plan=None) -> DataFrame:
    return ordered_findings(narrate_anomalies(dedup_anomalies(detect(series, plan))))


# --------------------------------------------------------------------------- report tables

def daily_sales(order_lines: DataFrame) -> DataFrame:
    o = sales_daily_orders(order_lines)
    return o.groupBy("date").agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
                                 F.countDistinct("order_id").alias("orders"))


def trailing_kpis(order_lines: DataFrame, support_tickets: DataFrame, campaign_days: DataFrame,
                  days: int = 7) -> DataFrame:
    sales = daily_sales(order_lines)
    latest = sales.agg(F.max("date").alias("latest_date"))
    s = sales.crossJoin(F.broadcast(latest))
    recent = F.col("date") >= F.date_sub("latest_date", days - 1)
    before = (F.col("date") >= F.date_sub("latest_date", 2 * days - 1)) & \
             (F.col("date") <= F.date_sub("latest_date", days))
    k = s.groupBy("latest_date").agg(
        F.sum(F.when(recent, F.col("revenue"))).alias("revenue_7d"),
        F.sum(F.when(before, F.col("revenue"))).alias("_rev_prev"),
        F.sum(F.when(recent, F.col("orders"))).alias("orders_7d"),
        F.sum(F.when(before, F.col("orders"))).alias("_ord_prev"))

    def change(cur: str, prev: str) -> Column:
        return F.when(F.coalesce(F.col(prev), F.lit(0)) == 0, F.lit(0.0)) \
            .otherwise((F.col(cur) - F.col(prev)) / F.col(prev) * 100)

    sup = support_tickets.groupBy(F.col("opened_at").cast("date").alias("date")).agg(
        F.count("*").alias("n"), F.avg("csat_score").alias("csat"))
    sup = sup.crossJoin(F.broadcast(latest)).where(F.col("date") >= F.date_sub("latest_date", days - 1)) \
        .agg(F.avg("csat").alias("csat_7d"), F.sum("n").alias("tickets_7d"))
    mk = marketing_daily(campaign_days).crossJoin(F.broadcast(latest)) \
        .where(F.col("date") >= F.date_sub("latest_date", days - 1)) \
        .agg(F.avg("roas").alias("roas_7d"))
    return k.crossJoin(sup).crossJoin(mk).select(
        "latest_date", F.coalesce("revenue_7d", F.lit(0.0)).alias("revenue_7d"),
        change("revenue_7d", "_rev_prev").alias("revenue_change_pct"),
        F.coalesce("orders_7d", F.lit(0)).cast("long").alias("orders_7d"),
        change("orders_7d", "_ord_prev").alias("orders_change_pct"),
        "csat_7d", F.coalesce("tickets_7d", F.lit(0)).cast("long").alias("tickets_7d"), "roas_7d")


def revenue_timeline(order_lines: DataFrame, accounts_latest: DataFrame,
                     findings: DataFrame) -> DataFrame:
    """Chart data as one long table: daily revenue and orders marked where a
    critical finding falls, plus revenue per category, region and month."""
    daily = daily_sales(order_lines)
    crit = findings.where(F.col("severity") == "critical").select("date").distinct() \
        .withColumn("critical", F.lit(True))
    d = daily.join(crit, "date", "left").select(
        F.lit("daily").alias("view"), F.date_format("date", "yyyy-MM-dd").alias("label"), "date",
        "revenue", "orders", F.coalesce("critical", F.lit(False)).alias("critical"))
    o = sales_daily_orders(order_lines)

    def by(view: str, label: Column, frame: DataFrame) -> DataFrame:
        return frame.groupBy(label.alias("label")).agg(
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
            F.countDistinct("order_id").alias("orders")).where(F.col("label").isNotNull()).select(
            F.lit(view).alias("view"), "label", F.lit(None).cast("date").alias("date"),
            "revenue", "orders", F.lit(None).cast("boolean").alias("critical"))

    per_cust = o.groupBy("customer_id", "order_id").agg(F.sum("revenue").alias("revenue"))
    reg = spread_join(per_cust, accounts_latest.select("customer_id", "region"), "customer_id", ["order_id"], counted=order_lines)
    return (d.unionByName(by("category", F.col("category"), o))
            .unionByName(by("region", F.col("region"), reg))
            .unionByName(by("month", F.date_format("date", "yyyy-MM"), o)))


def severity_counts(findings: DataFrame) -> DataFrame:
    spark = findings.sparkSession
    levels = spark.createDataFrame([(s, i + 1) for i, s in enumerate(SEVERITY_ORDER)],
                                   "severity string, severity_order int")
    counts = findings.groupBy("severity").agg(F.count("*").alias("findings"))
    out = levels.join(counts, "severity", "left").select(
        "severity", "severity_order", F.coalesce("findings", F.lit(0)).cast("long").alias("findings"))
    crit = F.sum(F.when(F.col("severity") == "critical", F.col("findings"))).over(Window.partitionBy())
    return out.withColumn("all_clear", crit == 0)


def search_anomalies(findings: DataFrame, severity: str | None = None,
                     text: str | None = None) -> DataFrame:
    """Severity filter and case-insensitive phrase search over the shown fields."""
    x = findings
    if severity:
        x = x.where(F.col("severity") == severity)
    if text:
        shown = F.lower(F.concat_ws(" ", F.col("date").cast("string"), "metric", "segment", "method",
                                    F.col("actual").cast("string"), F.col("expected").cast("string"),
                                    F.col("deviation_pct").cast("string"), "severity", "direction",
                                    *(["narrative"] if "narrative" in x.columns else [])))
        x = x.where(shown.contains(text.lower()))
    return x
