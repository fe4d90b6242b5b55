"""Churn and player valuation model jobs over the raw sources.

A fitted model is kept per source folder and application, so the holdout
reports of one model do not retrain it. Each fit writes its scores to a new
folder, which no later fit replaces.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import churn, ml
from storelens.operators.base import latest_accounts
from storelens.plans.sources import Sources
from storelens.session import checkpoint_root, source_path
from storelens.sources.tables import write_parquet

_fitted: dict[tuple[str, str, str], tuple] = {}


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    s = Sources(spark, root)
    return ml.label_encode([(s.accounts, "accounts", ml.CHURN_CATEGORIES),
                            (s.players, "players", list(ml.PLAYER_CATEGORIES))])


def _customers(spark: SparkSession, root: str) -> DataFrame:
    cols = ml.CHURN_CATEGORIES + ml.CHURN_NUMERIC + ["churned"]
    return latest_accounts(Sources(spark, root).accounts, cols)


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    c = _customers(spark, root).select("customer_id", "churned")
    return ml.stratified_split(c, "customer_id", "churned").select("customer_id", "churned",
                                                                   "in_holdout")


def _churn(spark: SparkSession, root: str):
    key = ("churn", spark.sparkContext.applicationId, root)
    if key not in _fitted:
        checkpoint_root(spark)
        frame = ml.churn_frame(_customers(spark, root))
        split = ml.stratified_split(frame, "customer_id", "churned").checkpoint()
        model = ml.fit_churn_model(split)
        path = source_path(spark, root, "ml", "churn_scores", uuid4().hex)
        write_parquet(ml.score_churn(model, split), path)
        _fitted[key] = (model, path)
    model, path = _fitted[key]
    return model, spark.read.parquet(path)


def churn_model_run(spark: SparkSession, root: str) -> DataFrame:
    """Train, score every customer, and write the holdout reports."""
    model, scored = _churn(spark, root)
    for name, df in [("confusion_matrix", ml.confusion_matrix(scored)),
                     ("classification_report", ml.classification_report(scored)),
                     ("roc_curve", ml.roc_curve(scored)), ("roc_auc", ml.roc_auc(scored)),
                     ("feature_importance", ml.feature_importance(model, ml.CHURN_FEATURES, spark)),
                     ("top_risk_customers",
                      ml.top_risk_customers(scored, _customers(spark, root)))]:
        write_parquet(df, source_path(spark, root, "ml", "churn", name))
    return scored


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ml.confusion_matrix(_churn(spark, root)[1])


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ml.classification_report(_churn(spark, root)[1])


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return ml.roc_curve(_churn(spark, root)[1])


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return ml.roc_auc(_churn(spark, root)[1])


def churn_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return ml.feature_importance(_churn(spark, root)[0], ml.CHURN_FEATURES, spark)


def top_risk_customers(spark: SparkSession, root: str) -> DataFrame:
    return ml.top_risk_customers(_churn(spark, root)[1], _customers(spark, root))


def churn_findings(spark: SparkSession, root: str) -> DataFrame:
    head = churn.churn_headline(_customers(spark, root))
    auc = roc_auc(spark, root).select("auc")
    risk = top_risk_customers(spark, root).agg(F.count("*").alias("high_risk_customers"))
    return head.crossJoin(auc).crossJoin(risk)


def _valuation_frame(spark: SparkSession, root: str) -> DataFrame:
    """Features of all players with their holdout, prepared once."""
    key = ("valuation frame", spark.sparkContext.applicationId, root)
    if key not in _fitted:
        checkpoint_root(spark)
        frame = ml.valuation_frame(Sources(spark, root).players)
        labelled = frame.where(F.col("market_value_m").isNotNull())
        split = ml.random_split(labelled, "player_id").select("player_id", "in_holdout")
        _fitted[key] = (frame.join(split, "player_id", "left").withColumn(
            "in_holdout", F.coalesce("in_holdout", F.lit(False))).checkpoint(),)
    return _fitted[key][0]


def _valuation(spark: SparkSession, root: str):
    key = ("valuation", spark.sparkContext.applicationId, root)
    if key not in _fitted:
        frame = _valuation_frame(spark, root)
        model = ml.fit_valuation(frame.where(~F.col("in_holdout")))
        pred = ml.predict_valuation(model, frame)
        scored = pred.select(
            "player_id", "market_value_m", "in_holdout", "prediction",
            F.bround("prediction", 2).alias("predicted_value_m"),
            F.bround(F.bround("prediction", 2) - F.col("market_value_m"), 2).alias("value_gap_m"))
        path = source_path(spark, root, "ml", "valuation_scores", uuid4().hex)
        write_parquet(scored, path)
        _fitted[key] = (model, path)
    model, path = _fitted[key]
    return model, spark.read.parquet(path)


def valuation_features(spark: SparkSession, root: str) -> DataFrame:
    f = ml.valuation_features(Sources(spark, root).players)
    return f.select("player_id", *[F.col(c).cast("int").alias(c) for c in ml.PLAYER_CATEGORIES.values()],
                    "age_squared", "assists_per_90", "goal_contribution", "contribution_per_90",
                    F.col("prime_age").cast("int").alias("prime_age"))


def player_valuation_run(spark: SparkSession, root: str) -> DataFrame:
    _valuation_frame(spark, root)
    with ThreadPoolExecutor(1) as pool:  # the folds need only the features, so they are fitted beside the model
        folds = pool.submit(cross_validate, spark, root)
        model, scored = _valuation(spark, root)
        validated = folds.result()
    players = Sources(spark, root).players
    for name, df in [
        ("regression_metrics", regression_metrics(spark, root)),
        ("cross_validate", validated),
        ("value_gaps", ml.value_gaps(scored, players)),
        ("position_summary", ml.position_summary(scored, players)),
        ("league_summary", ml.league_summary(players)),
        ("feature_importance", ml.feature_importance(model, ml.VALUATION_FEATURES, spark, 12)),
    ]:
        write_parquet(df, source_path(spark, root, "ml", "valuation", name))
    return scored.select("player_id", "market_value_m", "in_holdout", "predicted_value_m",
                         "value_gap_m")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    scored = _valuation(spark, root)[1]
    return ml.regression_metrics(scored.where("in_holdout"))


def cross_validate(spark: SparkSession, root: str) -> DataFrame:
    return ml.cross_validate(_valuation_frame(spark, root))


def value_gaps(spark: SparkSession, root: str) -> DataFrame:
    return ml.value_gaps(_valuation(spark, root)[1], Sources(spark, root).players)


def position_summary(spark: SparkSession, root: str) -> DataFrame:
    return ml.position_summary(_valuation(spark, root)[1], Sources(spark, root).players)


def league_summary(spark: SparkSession, root: str) -> DataFrame:
    return ml.league_summary(Sources(spark, root).players)


def valuation_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return ml.feature_importance(_valuation(spark, root)[0], ml.VALUATION_FEATURES, spark, 12)
