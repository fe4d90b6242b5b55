"""Campaign credit on journeys made up for the test, against plain simulation of the rule."""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.operators import credit


def test_credit_follows_what_a_removed_campaign_would_lose(spark):
    at = lambda h: dt.datetime(2024, 1, 1, h)
    ways = {1: ([10], True), 2: ([10, 20], True), 3: ([20, 20, 30], False), 4: ([20], True), 5: ([30], False), 6: ([10, 30], False)}
    clicks = [(100 * c + i, campaign, c, at(i)) for c, (way, _) in ways.items() for i, campaign in enumerate(way)]
    clicks += [clicks[0], (900, 30, 1, at(20)), (901, None, 1, at(0)), (902, 30, None, at(0))]  # a copy, after the order, without ids
    orders = [(c, at(10)) for c, (_, won) in ways.items() if won] + [(7, at(1))]
    touches = credit.journeys(spark.createDataFrame(clicks, "click_id long, campaign_id long, customer_id long, clicked_at timestamp_ntz"),
                              spark.createDataFrame(orders, "customer_id long, order_ts timestamp_ntz")).cache()
    got = {r.campaign_id: r for r in credit.campaign_credit(touches).collect()}

    def chance(without=None):
        moves = {}
        for way, won in ways.values():
            for a, b in zip(["start", *way], [*way, "won" if won else "lost"]):
                moves.setdefault(a, []).append("lost" if b == without else b)
        share = {s: 0.0 for s in moves} | {"won": 1.0, "lost": 0.0}
        for _ in range(500):
            share |= {s: sum(share[x] for x in to) / len(to) for s, to in moves.items()}
        return share["start"]

    effect = {c: 1 - chance(c) / chance() for c in (10, 20, 30)}
    assert {c: (r.touches, r.journeys) for c, r in got.items()} == {10: (3, 3), 20: (4, 3), 30: (3, 3)}
    for c, r in got.items():
        assert r.removal_effect == pytest.approx(effect[c], abs=1e-9)
        assert r.credited_customers == pytest.approx(3 * effect[c] / sum(effect.values()), abs=1e-9)
    lost = credit.campaign_credit(touches.where("not won"))
    assert {(r.removal_effect, r.credited_customers) for r in lost.collect()} == {(None, None)}
    assert credit.campaign_credit(touches.limit(0)).count() == 0
