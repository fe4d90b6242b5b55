"""Churn classifier and player valuation model on Spark ML.

Training and scoring are Spark ML estimators (distributed tree learners);
feature preparation, splits and every evaluation metric are DataFrame
aggregates, so nothing but fitted model parameters reaches the driver.

* Category codes: each distinct value's position in code-point order,
  computed from the distinct values (a small table per column).
* Splits: customers are ordered by a seeded hash of their key with the
  distributed position helper; a stratified holdout takes the first
  k rows of each class, with k chosen so the holdout is
  ceil(20 % of all rows) and each class within one row of 20 %.
* Missing feature values become -1, a value tree splits can isolate, so no
  row is dropped.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.quantiles import exact_percentile
from storelens.functions.expr import half_even
from storelens.functions.positions import with_position, with_running_sums

CHURN_CATEGORIES = ["plan", "region", "acquisition_channel"]
CHURN_NUMERIC = ["tenure_months", "monthly_charges", "num_products", "support_calls",
                 "late_payments", "avg_session_days", "complaints_6m"]
CHURN_FEATURES = CHURN_CATEGORIES + CHURN_NUMERIC
CHURN_FOREST = dict(numTrees=100, maxDepth=6, featureSubsetStrategy="sqrt", seed=42)

PLAYER_CATEGORIES = {"position": "pos_enc", "league": "league_enc",
                     "nationality": "nat_enc", "preferred_foot": "foot_enc"}
VALUATION_FEATURES = [
    "age", "age_squared", "pos_enc", "league_enc", "nat_enc", "foot_enc", "appearances", "goals",
    "assists", "goals_per_90", "assists_per_90", "avg_rating", "pass_accuracy", "dribbles_per_90",
    "tackles_per_90", "contract_years_left", "international", "int_caps", "weeks_injured",
    "goal_contribution", "contribution_per_90", "prime_age",
]
VALUATION_BOOSTING = dict(maxIter=300, maxDepth=4, stepSize=0.05, subsamplingRate=0.8, seed=42)
BOOSTING_ROWS = 50_000   # training rows per task; each round runs several short jobs over all of them
HOLDOUT = 0.2
MISSING = -1.0


# --------------------------------------------------------------------------- encoding

def category_codes(df: DataFrame, col: str, source: str | None = None) -> DataFrame:
    """(source_column, value, code): 0-based position of each distinct
    non-null value in code-point (binary string) order."""
    d = df.where(F.col(col).isNotNull()).select(F.col(col).cast("string").alias("value")).distinct()
    w = Window.orderBy("value")
    return d.select(F.lit(source or col).alias("source_column"), "value",
                    (F.row_number().over(w) - 1).cast("int").alias("code"))


def label_encode(tables: list[tuple[DataFrame, str, list[str]]]) -> DataFrame:
    out = None
    for df, name, cols in tables:
        for c in cols:
            part = category_codes(df, c, f"{name}.{c}")
            out = part if out is None else out.unionByName(part)
    return out


def encode(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add integer code columns (NULL for NULL values) via broadcast joins
    of each column's small value table."""
    out = df
    for col, name in mapping.items():
        codes = category_codes(df, col).select(F.col("value").alias(col), F.col("code").alias(name))
        out = out.join(F.broadcast(codes), col, "left")
    return out


# --------------------------------------------------------------------------- splits

def _seeded_order(key: str, seed: int) -> Column:
    return F.xxhash64(F.col(key), F.lit(seed))


def stratified_split(df: DataFrame, key: str, label: str, test: float = HOLDOUT,
                     seed: int = 42) -> DataFrame:
    """Adds ``in_holdout``: ceil(test * n) rows, each class within one row of
    test * its size, chosen by a seeded hash of ``key``."""
    counts = df.groupBy(label).agg(F.count("*").alias("_cnt"))
    c = counts.withColumn("_total", F.sum("_cnt").over(Window.partitionBy())) \
        .withColumn("_f", F.col("_cnt") * test)
    c = c.withColumn("_base", F.floor("_f")).withColumn("_frac", F.col("_f") - F.col("_base"))
    extra = (F.ceil(F.col("_total") * test) -
             F.sum("_base").over(Window.partitionBy())).cast("long")
    order = F.row_number().over(Window.orderBy(F.col("_frac").desc(), F.col(label)))
    c = c.withColumn("_k", (F.col("_base") + F.when((order <= extra) & (F.col("_frac") > 0), 1)
                            .otherwise(0)).cast("long"))
    c = c.withColumn("_offset", F.coalesce(F.sum("_cnt").over(
        Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = with_position(df.withColumn("_h", _seeded_order(key, seed)),
                           [F.col(label), F.col("_h"), F.col(key)], "_pos", start=0)
    j = ranked.join(F.broadcast(c.select(label, "_k", "_offset")), label)
    return j.withColumn("in_holdout", (F.col("_pos") - F.col("_offset")) < F.col("_k")) \
        .drop("_h", "_pos", "_k", "_offset")


def random_split(df: DataFrame, key: str, test: float = HOLDOUT, seed: int = 42) -> DataFrame:
    """Adds ``in_holdout`` for the first ceil(test * n) rows in seeded hash order."""
    n = df.agg(F.count("*").alias("_total"))
    ranked = with_position(df.withColumn("_h", _seeded_order(key, seed)),
                           [F.col("_h"), F.col(key)], "_pos", start=0)
    return (ranked.crossJoin(F.broadcast(n))
            .withColumn("in_holdout", F.col("_pos") < F.ceil(F.col("_total") * test))
            .drop("_h", "_pos", "_total"))


# --------------------------------------------------------------------------- churn model

def churn_frame(accounts_latest: DataFrame) -> DataFrame:
    x = encode(accounts_latest, {c: f"{c}_code" for c in CHURN_CATEGORIES})
    feats = [F.coalesce(F.col(f"{c}_code").cast("double"), F.lit(MISSING)).alias(c)
             for c in CHURN_CATEGORIES]
    feats += [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in CHURN_NUMERIC]
    return x.select("customer_id", F.col("churned").cast("int").alias("churned"), *feats)


def fit_churn_model(frame_with_split: DataFrame, forest: dict | None = None):
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    train = assembler.transform(frame_with_split.where(~F.col("in_holdout")))
    rf = RandomForestClassifier(labelCol="churned", featuresCol="features",
                                **(forest or CHURN_FOREST))
    return rf.fit(train.withColumn("churned", F.col("churned").cast("double")))


def score_churn(model, frame_with_split: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features")
    p = model.transform(assembler.transform(frame_with_split))
    prob = vector_to_array(F.col("probability"))[1]
    return p.select("customer_id", "churned", "in_holdout", prob.alias("churn_probability"),
                    F.when(prob >= 0.5, 1).otherwise(0).alias("predicted"))


def feature_importance(model, names: list[str], spark, k: int | None = None) -> DataFrame:
    """Model impurity importances as a small table, largest first."""
    imp = [(n, float(v)) for n, v in zip(names, model.featureImportances.toArray())]
    df = spark.createDataFrame(imp, "feature string, importance double")
    df = df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("feature"))))
    return df.where(F.col("rank") <= k) if k else df


def confusion_matrix(scored: DataFrame) -> DataFrame:
    h = scored.where("in_holdout")
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = h.groupBy(F.col("churned").alias("actual"), F.col("predicted")).agg(
        F.count("*").alias("customers"))
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))


def classification_report(scored: DataFrame) -> DataFrame:
    cm = confusion_matrix(scored)
    m = cm.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("customers")))
                 .alias(f"c{a}{p}") for a in (0, 1) for p in (0, 1)])

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    rows = []
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"c{k}{k}"), F.col(f"c{o}{k}"), F.col(f"c{k}{o}")
        prec, rec = div(tp, tp + fp), div(tp, tp + fn)
        f1 = F.when(prec + rec == 0, 0.0).otherwise(2 * prec * rec / (prec + rec))
        rows.append((str(k), prec, rec, f1, tp + fn))
    n = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    acc = div(F.col("c00") + F.col("c11"), n)
    macro = [(rows[0][i] + rows[1][i]) / 2 for i in (1, 2, 3)]
    weighted = [div(rows[0][i] * rows[0][4] + rows[1][i] * rows[1][4], n) for i in (1, 2, 3)]
    structs = [F.struct(F.lit(r[0]).alias("label"), r[1].alias("precision"), r[2].alias("recall"),
                        r[3].alias("f1_score"), r[4].cast("long").alias("support")) for r in rows]
    structs.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"),
                            acc.alias("recall"), acc.alias("f1_score"), n.cast("long").alias("support")))
    for name, vals in (("macro avg", macro), ("weighted avg", weighted)):
        structs.append(F.struct(F.lit(name).alias("label"), vals[0].alias("precision"),
                                vals[1].alias("recall"), vals[2].alias("f1_score"),
                                n.cast("long").alias("support")))
    return m.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def _score_counts(scored: DataFrame) -> DataFrame:
    h = scored.where("in_holdout")
    return h.groupBy(F.col("churn_probability").alias("threshold")).agg(
        F.count_if(F.col("churned") == 1).alias("pos"), F.count_if(F.col("churned") != 1).alias("neg"))


def roc_curve(scored: DataFrame) -> DataFrame:
    """One row per distinct score t (fpr, tpr of scores >= t) plus the
    starting point at +infinity. Scores are first reduced to per-score
    counts; the running sums over them are distributed (range partitions
    plus partition offsets), not one window over every score."""
    c = _score_counts(scored)
    totals = c.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_Ng"))
    run = with_running_sums(c, [F.col("threshold").desc()], ["pos", "neg"])
    pts = run.crossJoin(F.broadcast(totals)).select(
        "threshold", F.try_divide(F.col("running_neg").cast("double"), F.col("_Ng")).alias("fpr"),
        F.try_divide(F.col("running_pos").cast("double"), F.col("_P")).alias("tpr"))
    start = scored.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)],
                                                "threshold double, fpr double, tpr double")
    return start.unionByName(pts)


def roc_auc(scored: DataFrame) -> DataFrame:
    """P(score of a positive > score of a negative), ties counting half."""
    c = _score_counts(scored)
    run = with_running_sums(c, [F.col("threshold").asc()], ["neg"])
    x = run.select("pos", "neg", (F.col("running_neg") - F.col("neg")).alias("neg_below"))
    return x.agg(
        (F.sum("pos") + F.sum("neg")).alias("holdout_customers"),
        F.try_divide(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)),
                     (F.sum("pos") * F.sum("neg")).cast("double")).alias("auc"))


def top_risk_customers(scored: DataFrame, accounts_latest: DataFrame, q: float = 0.9) -> DataFrame:
    top = scored.where(F.col("churn_probability") >= F.lit(exact_percentile(scored, "churn_probability", q)))
    acc = accounts_latest.select("customer_id", "plan", "tenure_months", "support_calls",
                                 "late_payments")
    return top.join(acc, "customer_id").select("customer_id", "plan", "tenure_months",
                                               "support_calls", "late_payments", "churn_probability")


# --------------------------------------------------------------------------- valuation model

def valuation_features(players: DataFrame) -> DataFrame:
    apps = F.greatest(F.col("appearances"), F.lit(1))
    x = encode(players, PLAYER_CATEGORIES)
    x = x.withColumns({
        "assists_per_90": half_even(F.col("assists") / apps, 2),
        "age_squared": (F.col("age") * F.col("age")).cast("int"),
        "goal_contribution": (F.col("goals") + F.col("assists")).cast("int"),
        "prime_age": F.when(F.col("age").between(23, 28), 1).when(F.col("age").isNotNull(), 0),
    })
    return x.withColumn("contribution_per_90", F.col("goals_per_90") + F.col("assists_per_90"))


def valuation_frame(players: DataFrame) -> DataFrame:
    f = valuation_features(players)
    return f.select("player_id", "market_value_m",
                    *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c)
                      for c in VALUATION_FEATURES])


def dealt_for_boosting(train: DataFrame) -> DataFrame:
    """The same rows in as many partitions as their number calls for. Boosting
    starts a task per partition over a thousand times, so near-empty partitions
    cost more than the learning, and too few leave cores idle."""
    parts = -(-train.count() // BOOSTING_ROWS)
    if parts <= 1:
        return train.coalesce(1)
    return train.repartition(parts, "player_id").sortWithinPartitions("player_id")


def fit_valuation(train: DataFrame, boosting: dict | None = None):
    train = dealt_for_boosting(train.where(F.col("market_value_m").isNotNull()))
    assembler = VectorAssembler(inputCols=VALUATION_FEATURES, outputCol="features")
    gbt = GBTRegressor(labelCol="market_value_m", featuresCol="features", checkpointInterval=10,
                       **(boosting or VALUATION_BOOSTING))
    return gbt.fit(assembler.transform(train))


def predict_valuation(model, frame: DataFrame) -> DataFrame:
    assembler = VectorAssembler(inputCols=VALUATION_FEATURES, outputCol="features")
    return model.transform(assembler.transform(frame)).drop("features")


def regression_metrics(pred: DataFrame, label: str = "market_value_m",
                       prediction: str = "prediction") -> DataFrame:
    y, p = F.col(label), F.col(prediction)
    d = pred.where(y.isNotNull())
    mean = d.agg(F.avg(label).alias("_m"))
    return d.crossJoin(F.broadcast(mean)).agg(
        F.count("*").alias("holdout_players"), F.avg(F.abs(y - p)).alias("mae"),
        (1 - F.try_divide(F.sum((y - p) ** 2), F.sum((y - F.col("_m")) ** 2))).alias("r2"))


def contiguous_folds(labelled: DataFrame, key: str, k: int = 5) -> DataFrame:
    """Fold 1..k over ``key`` order, the first n mod k folds one row larger."""
    n = labelled.agg(F.count("*").alias("_total"))
    x = with_position(labelled, [F.col(key)], "_pos", start=0).crossJoin(F.broadcast(n))
    q = F.floor(F.col("_total") / k)
    r = F.col("_total") - q * k
    big = r * (q + 1)
    fold = F.when(F.col("_pos") < big, F.floor(F.col("_pos") / (q + 1)) + 1) \
        .otherwise(r + F.floor((F.col("_pos") - big) / F.greatest(q, F.lit(1))) + 1)
    return x.withColumn("fold", fold.cast("int")).drop("_pos", "_total")


def cross_validate(frame: DataFrame, k: int = 5, boosting: dict | None = None) -> DataFrame:
    folded = contiguous_folds(frame.where(F.col("market_value_m").isNotNull()), "player_id", k)
    folded = folded.cache()

    def judged(i: int) -> DataFrame:
        model = fit_valuation(folded.where(F.col("fold") != i), boosting)
        pred = predict_valuation(model, folded.where(F.col("fold") == i))
        return regression_metrics(pred).select(F.lit(i).alias("fold"), F.col("holdout_players").alias("players"), "r2")

    with ThreadPoolExecutor(k) as pool:  # a fit is many short jobs in a row, so the folds run side by side
        parts = list(pool.map(judged, range(1, k + 1)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy()
    return out.select("fold", "players", "r2", F.avg("r2").over(w).alias("r2_mean"),
                      F.stddev_pop("r2").over(w).alias("r2_std"))


def value_gaps(scored: DataFrame, players: DataFrame, threshold: float = 3.0,
               under: int = 15, over: int = 10) -> DataFrame:
    info = players.select("player_id", "full_name", "position", "league", "age", "goals", "assists",
                          "avg_rating")
    x = scored.join(info, "player_id")
    u = x.where(F.col("value_gap_m") > threshold).orderBy(
        F.col("value_gap_m").desc(), "player_id").limit(under).withColumn("list", F.lit("undervalued"))
    o = x.where(F.col("value_gap_m") < -threshold).orderBy(
        F.col("value_gap_m"), "player_id").limit(over).withColumn("list", F.lit("overvalued"))
    cols = ["list", "player_id", "full_name", "position", "league", "age", "goals", "assists",
            "avg_rating", "market_value_m", "predicted_value_m", "value_gap_m"]
    return u.select(*cols).unionByName(o.select(*cols))


def position_summary(scored: DataFrame, players: DataFrame) -> DataFrame:
    x = scored.select("player_id", "predicted_value_m").join(players, "player_id")
    g = x.groupBy("position").agg(
        F.count("*").alias("players"), half_even(F.avg("market_value_m"), 2).alias("avg_actual"),
        half_even(F.avg("predicted_value_m"), 2).alias("avg_predicted"),
        half_even(F.avg("goals"), 2).alias("avg_goals"), half_even(F.avg("avg_rating"), 2).alias("avg_rating"))
    return g.withColumn("value_rank", F.row_number().over(
        Window.orderBy(F.col("avg_actual").desc_nulls_last(), F.col("position"))))


def league_summary(players: DataFrame) -> DataFrame:
    g = players.groupBy("league").agg(
        F.count("*").alias("players"), half_even(F.avg("market_value_m"), 2).alias("avg_value"),
        half_even(F.sum("market_value_m"), 2).alias("total_value"))
    return g.withColumn("value_rank", F.row_number().over(
        Window.orderBy(F.col("avg_value").desc_nulls_last(), F.col("league"))))
