"""Social engagement study and descriptive statistics.

Every statistic is a Spark aggregate: correlations from ``covar_samp`` /
``stddev_samp`` (numerically stable, merged across partitions), quantiles
from ``percentile`` (exact) or ``percentile_approx`` (bounded memory), and
least-squares fits from power sums solved in closed form. Kernel densities
first reduce the data to counts per distinct value, so the grid work grows
with the number of distinct values, not rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storelens.functions.expr import half_even, label_order, line_value

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
HOURS = list(range(24))
CORRELATION_METRICS = ["reach", "impressions", "likes", "comments", "shares", "engagement_rate"]
HISTOGRAM_COLUMNS = ["likes", "shares", "comments"]
SERIES = 13              # terms of a density cell's series


def engagement_rate() -> Column:
    """(likes + comments + shares) / reach * 100, half to even at 2 places;
    NULL when reach is 0 or a count is NULL."""
    total = (F.col("likes") + F.col("comments") + F.col("shares")).cast(DecimalType(38, 0))
    rate = F.when(F.col("reach") != 0, total * 100 / F.col("reach").cast(DecimalType(38, 0)))
    return half_even(rate, 2)


def with_engagement(posts: DataFrame) -> DataFrame:
    return posts.withColumn("engagement_rate", engagement_rate())


def post_engagement(posts: DataFrame) -> DataFrame:
    return with_engagement(posts).select("post_id", "platform", "post_type", "day_posted",
                                         "hour_posted", "reach", "engagement_rate")


def engagement_by_platform(posts: DataFrame) -> DataFrame:
    x = with_engagement(posts)
    tags = F.array(
        F.struct(F.lit("platform").alias("d"), F.col("platform").alias("v"),
                 F.col("reach").alias("r")),
        F.struct(F.lit("post_type").alias("d"), F.col("post_type").alias("v"),
                 F.lit(None).cast("long").alias("r")),
    )
    g = (x.select(F.explode(tags).alias("t"), "engagement_rate")
         .groupBy(F.col("t.d").alias("dimension"), F.col("t.v").alias("value"))
         .agg(F.count("*").alias("posts"), F.avg("engagement_rate").alias("avg_engagement_rate"),
              F.avg("t.r").alias("avg_reach")))
    w = Window.partitionBy("dimension").orderBy(F.col("avg_engagement_rate").desc_nulls_last(),
                                                F.col("value"))
    return g.withColumn("rank_in_dimension", F.row_number().over(w))


def best_posting_choices(posts: DataFrame) -> DataFrame:
    x = with_engagement(posts)
    tags = F.array(*[
        F.struct(F.lit(d).alias("d"), F.col(d).cast("string").alias("v"),
                 (F.col(d) if d == "hour_posted" else F.lit(None).cast("int")).alias("n"))
        for d in ["platform", "post_type", "day_posted", "hour_posted"]])
    g = (x.select(F.explode(tags).alias("t"), "engagement_rate")
         .where(F.col("t.v").isNotNull())
         .groupBy(F.col("t.d").alias("dimension"), F.col("t.v").alias("v"), F.col("t.n").alias("n"))
         .agg(F.avg("engagement_rate").alias("m")))
    order = F.when(F.col("m").isNotNull(), F.struct(-F.col("m"), F.col("n"), F.col("v")))
    return g.groupBy("dimension").agg(
        F.min_by("v", order).alias("best_value"),
        F.min_by("m", order).alias("avg_engagement_rate"))


def day_hour_matrix(posts: DataFrame) -> DataFrame:
    x = with_engagement(posts).where(F.col("day_posted").isin(WEEKDAYS))
    p = x.groupBy("day_posted").pivot("hour_posted", HOURS).agg(F.avg("engagement_rate"))
    return p.select("day_posted", label_order("day_posted", WEEKDAYS).alias("day_order"),
                    *[F.col(str(h)).cast("double").alias(f"h{h}") for h in HOURS])


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both values
    are present; NULL with fewer than two such rows or zero variance."""
    pairs = [(a, b) for a in cols for b in cols]
    tags = F.array(*[F.struct(F.lit(a).alias("mx"), F.lit(b).alias("my"),
                              F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
                     for a, b in pairs])
    e = df.select(F.explode(tags).alias("t")).select("t.*").where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    g = e.groupBy("mx", "my").agg(F.count("*").alias("pairs"), F.covar_samp("x", "y").alias("c"),
                                  F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"))
    defined = (F.col("pairs") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    corr = F.when(defined & (F.col("mx") == F.col("my")), F.lit(1.0)) \
        .when(defined, F.col("c") / (F.col("sx") * F.col("sy")))
    spine = df.sparkSession.createDataFrame(pairs, "mx string, my string")
    return (spine.join(g, ["mx", "my"], "left")
            .select(F.col("mx").alias("metric_x"), F.col("my").alias("metric_y"),
                    F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
                    corr.alias("correlation")))


def post_correlations(posts: DataFrame) -> DataFrame:
    return correlation_matrix(with_engagement(posts), CORRELATION_METRICS)


def histogram(df: DataFrame, cols: list[str], bins: int = 40, by: str | None = None) -> DataFrame:
    """Equal-width counts per column over its own [min, max], last bin closed;
    a constant column spans [v - 0.5, v + 0.5]. Empty bins are kept. With
    ``by``, each group gets its own range and bins (the group value is
    folded into ``column_name`` as ``column|group``)."""
    def name(c: str):
        if by is None:
            return F.lit(c)
        return F.concat(F.lit(c + "|"), F.col(by).cast("string"))

    long = df.select(F.explode(F.array(*[
        F.struct(name(c).alias("column_name"), F.col(c).cast("double").alias("x")) for c in cols
    ])).alias("t")).select("t.*").where(F.col("x").isNotNull() & F.col("column_name").isNotNull())
    stats = long.groupBy("column_name").agg(F.min("x").alias("a0"), F.max("x").alias("b0"))
    stats = stats.select(
        "column_name",
        F.when(F.col("a0") == F.col("b0"), F.col("a0") - 0.5).otherwise(F.col("a0")).alias("a"),
        F.when(F.col("a0") == F.col("b0"), F.col("b0") + 0.5).otherwise(F.col("b0")).alias("b"))
    stats = stats.withColumn("w", (F.col("b") - F.col("a")) / bins)
    binned = long.join(F.broadcast(stats), "column_name").select(
        "column_name",
        F.least(F.floor((F.col("x") - F.col("a")) / F.col("w")) + 1, F.lit(bins)).cast("int")
        .alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count("*").alias("count"))
    spine = stats.select("column_name", "a", "w",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (spine.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin",
                    (F.col("a") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
                    (F.col("a") + F.col("bin") * F.col("w")).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def _hermite(order: int) -> list[float]:
    """Coefficients of the Hermite polynomial, lowest power first."""
    before, now = [0.0], [1.0]
    for k in range(order):
        below = [k * c for c in before] + [0.0] * (len(now) + 1 - len(before))
        before, now = now, [a - b for a, b in zip([0.0, *now], below)]
    return now


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth s * n^(-1/5).

    Values are first added up in cells of half a bandwidth, as powers of their
    distance from the cell's middle. A cell's part in the curve is then a short
    series in these sums, exact to about 12 digits. So each value is read once
    and only cells, not values, meet the points of the grid.
    """
    vals = df.select(F.col(col).cast("double").alias("x")).where("x is not null")
    st = vals.agg(F.count("*").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi"), F.stddev_samp("x").alias("s"))
    st = st.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    cell = F.floor((F.col("x") - F.col("lo")) / F.col("h") * 2)
    middle = F.col("lo") + (F.col("cell") + 0.5) * F.col("h") / 2
    cells = (vals.crossJoin(F.broadcast(st)).where("h > 0").withColumn("cell", cell)
             .withColumn("middle", middle).withColumn("d", (F.col("x") - F.col("middle")) / F.col("h"))
             .groupBy("cell", "middle").agg(*(F.sum(F.pow("d", F.lit(k)) / math.factorial(k)).alias(f"m{k}") for k in range(SERIES))))
    grid = st.withColumn("g0", F.col("lo") - 3 * F.col("h")).withColumn(
        "step", (F.col("hi") - F.col("lo") + 6 * F.col("h")) / (points - 1)).select(
        "n", "h", "g0", "step", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index")) \
        .withColumn("g", F.col("g0") + F.col("point_index") * F.col("step"))
    t, series = F.col("t"), F.lit(0.0)
    for k in range(SERIES):
        value = F.lit(0.0)
        for c in reversed(_hermite(k)):
            value = value * t + c
        series = series + value * F.col(f"m{k}")
    sums = cells.crossJoin(F.broadcast(grid.select("point_index", "g", "h"))) \
        .withColumn("t", (F.col("g") - F.col("middle")) / F.col("h")) \
        .groupBy("point_index").agg(F.sum(F.exp(-t * t / 2) * series).alias("k"))
    ok = (F.col("n") >= 2) & (F.col("h") > 0)
    return (grid.join(sums, "point_index", "left")
            .select(F.col("point_index").cast("int"),
                    F.when(ok, F.col("g")).alias("x"),
                    F.when(ok, F.greatest(F.lit(0.0), F.col("k")) / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
                    .alias("density")))


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers at the last value within
    1.5 IQR, and outlier counts per group."""
    q = df.where(F.col(col).isNotNull()).groupBy(by).agg(
        F.count("*").alias("n"),
        F.percentile(col, [0.25, 0.5, 0.75]).alias("p"))
    q = q.select(by, "n", F.col("p")[0].alias("q1"), F.col("p")[1].alias("median"),
                 F.col("p")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    j = df.where(F.col(col).isNotNull()).select(by, F.col(col).cast("double").alias("v")) \
        .join(F.broadcast(q), by)
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    w = j.groupBy(by).agg(
        F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo) | (F.col("v") > hi)).alias("outliers"))
    return q.join(w, by).select(by, "n", "q1", "median", "q3", "iqr", "lower_whisker",
                                "upper_whisker", "outliers")


def column_summary(df: DataFrame, col: str) -> DataFrame:
    v = F.col(col)
    return df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                  F.median(v).cast("double").alias("median"),
                  F.min(v).cast("double").alias("min"), F.max(v).cast("double").alias("max"))


def _det3(m: list[list[Column]]) -> Column:
    return (m[0][0] * (m[1][1] * m[2][2] - m[1][2] * m[2][1])
            - m[0][1] * (m[1][0] * m[2][2] - m[1][2] * m[2][0])
            + m[0][2] * (m[1][0] * m[2][1] - m[1][1] * m[2][0]))


def polynomial_trend(df: DataFrame, x: str, y: str, points: int = 100) -> DataFrame:
    """Least-squares quadratic y = c0 + c1 x + c2 x^2 from centred power sums
    (one aggregate), solved by Cramer's rule, evaluated on an even grid."""
    d = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
    m = d.agg(F.avg("x").alias("mx"), F.min("x").alias("lo"), F.max("x").alias("hi"),
              F.countDistinct("x").alias("nd"))
    u = F.col("x") - F.col("mx")
    s = d.crossJoin(F.broadcast(m)).groupBy("mx", "lo", "hi", "nd").agg(
        F.count("*").alias("s0"), F.sum(u).alias("s1"), F.sum(u ** 2).alias("s2"),
        F.sum(u ** 3).alias("s3"), F.sum(u ** 4).alias("s4"), F.sum("y").alias("t0"),
        F.sum(u * F.col("y")).alias("t1"), F.sum(u ** 2 * F.col("y")).alias("t2"))
    c = {k: F.col(k) for k in ["s0", "s1", "s2", "s3", "s4", "t0", "t1", "t2"]}
    a = [[c["s0"], c["s1"], c["s2"]], [c["s1"], c["s2"], c["s3"]], [c["s2"], c["s3"], c["s4"]]]
    t = [c["t0"], c["t1"], c["t2"]]
    det = _det3(a)
    sol = []
    for k in range(3):
        mk = [[t[i] if j == k else a[i][j] for j in range(3)] for i in range(3)]
        sol.append(_det3(mk) / det)
    b0, b1, b2 = sol
    mx = F.col("mx")
    ok = F.col("nd") >= 3
    coef = s.select("lo", "hi",
                    F.when(ok, b0 - b1 * mx + b2 * mx * mx).alias("c0"),
                    F.when(ok, b1 - 2 * b2 * mx).alias("c1"),
                    F.when(ok, b2).alias("c2"), ok.alias("ok"))
    grid = coef.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    gx = F.col("lo") + F.col("point_index") * (F.col("hi") - F.col("lo")) / (points - 1)
    grid = grid.withColumn("x", F.when(F.col("ok"), gx))
    return grid.select(F.col("point_index").cast("int"), "x",
                       (F.col("c0") + F.col("c1") * F.col("x") + F.col("c2") * F.col("x") ** 2)
                       .alias("fitted"), "c0", "c1", "c2")


QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def approx_value_quantiles(order_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate net-value quantiles per category with bounded memory per
    group (rank error about lines / accuracy); min and max exact."""
    from storelens.operators.base import distinct_lines

    x = distinct_lines(order_lines, ["category", "quantity", "unit_price", "discount_pct"]) \
        .where(F.col("unit_price").isNotNull()) \
        .withColumn("net", line_value().cast("double"))
    g = x.groupBy("category").agg(
        F.count("*").alias("lines"), F.min("net").alias("min"), F.max("net").alias("max"),
        F.percentile_approx("net", QUANTILES, accuracy).alias("q"))
    return g.select("category", "lines", "min",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90", "p99"])],
                    "max")


def approx_monthly_active_customers(order_lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact line counts and HyperLogLog++ customer estimates per month."""
    from storelens.functions.expr import month_start
    from storelens.operators.base import distinct_lines

    x = order_lines.withColumn("month", month_start("order_ts"))
    lines = distinct_lines(x, ["month"]).groupBy("month").agg(F.count("*").alias("lines"))
    cust = x.groupBy("month").agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"))
    return lines.join(cust, "month").select("month", "lines", "approx_customers")
