"""Players that resemble a transfer target but cost less."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAITS = ["age", "appearances", "assists", "goals_per_90", "avg_rating", "dribbles_per_90", "tackles_per_90"]
ALTERNATIVES = 5
CANDIDATES = 100_000     # players sent to the tasks at once (7 MB)
AT_ONCE = 200_000        # distances that a task holds at once, few enough for the processor's cache
PLAYERS_PER_TASK = 10_000


def _standardised(players: DataFrame) -> DataFrame:
    """Players with a market value; traits in deviations from the mean of all players."""
    moments = players.agg(*(f(F.col(c).cast("double")).alias(f"{c}_{n}") for c in TRAITS for n, f in (("mean", F.avg), ("dev", F.stddev_pop))))
    return players.crossJoin(F.broadcast(moments)).where("market_value_m is not null").select(
        "player_id", "position", F.col("market_value_m").cast("double").alias("value"),
        *(F.coalesce(F.try_divide(F.col(c) - F.col(f"{c}_mean"), F.col(f"{c}_dev")), F.lit(0.0)).alias(c) for c in TRAITS))


def _by_position(table: pa.Table) -> Iterator[tuple[str | None, dict[str, np.ndarray]]]:
    """Columns of the players in each position, in the order of the table."""
    for position in table["position"].unique():
        same = pc.is_null(table["position"]) if position.as_py() is None else pc.equal(table["position"], position)
        rows = table.filter(same)
        yield position.as_py(), {c: rows[c].to_numpy() for c in ("player_id", "value", *TRAITS)}


def similar_players(players: DataFrame, alternatives: int = ALTERNATIVES) -> DataFrame:
    """``player_id, similar_rank, alternative_id, distance, saving_m``: the nearest
    cheaper players in the same position.

    Candidates are sent to every task in groups of at most ``CANDIDATES``, by
    position and in order of value. A task measures only the distances to cheaper
    players in the same position, and keeps only the nearest of each group.
    """
    own = _standardised(players).where("not isnan(value)")
    count = own.count()
    groups = max(1, -(-count // CANDIDATES))
    tasks = max(1, -(-count // PLAYERS_PER_TASK))
    # players of one position and similar value share their candidates; every task gets dear and cheap ones
    dealt = own.repartition(tasks, F.xxhash64("player_id")).sortWithinPartitions("position", "value")
    found = None
    for group in range(groups):
        table = own.where(F.pmod(F.xxhash64("player_id"), F.lit(groups)) == group).orderBy("value", "player_id").toArrow()
        sent = own.sparkSession.sparkContext.broadcast(dict(_by_position(table)))

        def nearest(batches):
            for position, mine in (found for b in batches for found in _by_position(pa.Table.from_batches([b]))):
                other = sent.value.get(position)
                if other is None:
                    continue
                cheaper = np.searchsorted(other["value"], mine["value"])
                stop = len(cheaper)
                while stop and cheaper[stop - 1]:  # the dearest first: they have the most candidates
                    width = cheaper[stop - 1]
                    part = slice(max(0, stop - max(1, AT_ONCE // width)), stop)
                    stop = part.start
                    distance = np.sqrt(sum((mine[c][part, None] - other[c][None, :width]) ** 2 for c in TRAITS))
                    distance[np.arange(width) >= cheaper[part, None]] = np.inf
                    last = min(alternatives, width) - 1
                    row, at = np.nonzero((distance <= np.partition(distance, last, axis=1)[:, last, None]) & np.isfinite(distance))
                    order = np.lexsort((other["player_id"][at], distance[row, at], row))
                    order = order[np.arange(len(row)) - np.searchsorted(row, row) < alternatives]
                    row, at = row[order], at[order]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                        mine["player_id"][part][row], other["player_id"][at], distance[row, at], mine["value"][part][row] - other["value"][at])],
                        names=["player_id", "alternative_id", "distance", "saving_m"])

        near = dealt.mapInArrow(nearest, "player_id long, alternative_id long, distance double, saving_m double")
        found = near if found is None else found.union(near)
    rank = F.row_number().over(Window.partitionBy("player_id").orderBy("distance", "alternative_id"))
    return found.withColumn("similar_rank", rank).where(F.col("similar_rank") <= alternatives).select(
        "player_id", "similar_rank", "alternative_id", "distance", "saving_m")
