"""Scouting jobs over the raw sources in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.scouting import similar_players
from storelens.plans.sources import Sources
from storelens.sources.tables import stored


def similar_players_run(spark: SparkSession, root: str) -> DataFrame:
    """Store and return the nearest cheaper alternatives to every player."""
    return stored(similar_players(Sources(spark, root).players), root, "scouting", "alternatives")
