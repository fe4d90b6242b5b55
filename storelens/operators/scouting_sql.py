"""Reference SQL (DuckDB dialect) for similar players."""

from storelens.operators.scouting import TRAITS

SIMILAR_PLAYERS = "WITH m AS (SELECT " + ", ".join(f"avg({t}) AS {t}_mean, nullif(stddev_pop({t}), 0) AS {t}_dev" for t in TRAITS) + """ FROM players),
p AS (SELECT player_id, position, market_value_m AS value, """ + ", ".join(f"coalesce(({t} - {t}_mean) / {t}_dev, 0) AS {t}" for t in TRAITS) + """
  FROM players, m WHERE market_value_m IS NOT NULL),
d AS (SELECT a.player_id, b.player_id AS alternative_id, a.value - b.value AS saving_m,
    sqrt(""" + " + ".join(f"(a.{t} - b.{t}) ** 2" for t in TRAITS) + """) AS distance
  FROM p a JOIN p b ON a.position = b.position AND b.value < a.value)
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY distance, alternative_id) AS INTEGER) AS similar_rank,
  alternative_id, distance, saving_m
FROM d QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY distance, alternative_id) <= 5
"""

REFERENCE_SQL = {"similar_players_run": SIMILAR_PLAYERS}
