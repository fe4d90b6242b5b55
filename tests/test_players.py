"""Player valuation and scouting: how the work is dealt, and what it must not change."""

from __future__ import annotations

import math

from storelens.operators import ml, scouting


def test_boosting_gets_as_many_partitions_as_its_rows_call_for(spark, monkeypatch):
    players = spark.range(25).withColumnRenamed("id", "player_id").repartition(12)
    assert ml.dealt_for_boosting(players).rdd.getNumPartitions() == 1
    monkeypatch.setattr(ml, "BOOSTING_ROWS", 10)
    dealt = ml.dealt_for_boosting(players)
    assert dealt.rdd.getNumPartitions() == 3
    assert sorted(r.player_id for r in dealt.collect()) == list(range(25))


def test_alternatives_do_not_depend_on_groups_and_tasks(spark, monkeypatch):
    """Made-up players; many share their traits, so that ties go to the lower id."""
    rows = [(i, "ab"[i % 2], float(i * 7 % 11), *(float(i * k % 3) for k in range(1, 8))) for i in range(60)]
    players = spark.createDataFrame(rows, ["player_id", "position", "market_value_m", *scouting.TRAITS])
    for name, value in (("CANDIDATES", 25), ("PLAYERS_PER_TASK", 20), ("AT_ONCE", 30)):
        monkeypatch.setattr(scouting, name, value)
    got = {(r.player_id, r.similar_rank): r.alternative_id for r in scouting.similar_players(players).collect()}
    own = {r.player_id: r for r in scouting._standardised(players).collect()}
    want = {}
    for a in own.values():
        near = sorted((math.dist([a[t] for t in scouting.TRAITS], [b[t] for t in scouting.TRAITS]).__round__(9), b.player_id)
                      for b in own.values() if b.position == a.position and b.value < a.value)
        want |= {(a.player_id, rank): b for rank, (_, b) in enumerate(near[:5], 1)}
    assert got == want
