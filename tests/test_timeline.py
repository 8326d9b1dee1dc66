"""Spans of time that end at an event, and sessions, at their exact borders."""

from __future__ import annotations

import random

from riskloom.operators.ordered import neighbor_values
from riskloom.operators.trailing import trailing_members, trailing_sums, with_session_start


def test_trailing_sums_and_members_match_plain_search(spark):
    draw = random.Random(5)
    rows = [(draw.randrange(3), draw.randrange(4), draw.randrange(60), draw.choice([None, 1.0, 2.5])) for _ in range(300)]
    rows += [(9, 1, 10, 4.0), (9, 2, 20, None)]  # the first is exactly one span before the second
    df = spark.createDataFrame(rows, "k long, m long, time_stamp long, v double")
    sums = {(r.k, r.time_stamp): (r.v_short, r.v_long) for r in
            trailing_sums(df, ["k"], {"short": 10, "long": 25}, ["v"]).collect()}
    members = {(r.k, r.time_stamp): r.many for r in trailing_members(df, "k", "m", 10, "many").collect()}

    def total(k, t, span):
        values = [v for a, _, s, v in rows if a == k and t - span < s <= t and v is not None]
        return sum(values) if values else None

    times = {(k, t) for k, _, t, _ in rows}
    assert sums == {(k, t): (total(k, t, 10), total(k, t, 25)) for k, t in times}
    for k, t in times:
        assert members[k, t] == len({m for a, m, s, _ in rows if a == k and t - 10 < s <= t})


def test_session_ends_after_the_pause(spark):
    df = spark.createDataFrame([(1, t) for t in (0, 1000, 2800, 2800, 4601)] + [(2, 2000)], "uid long, time_stamp long")
    found = sorted(tuple(r) for r in with_session_start(df, ["uid"], 1800).select("uid", "time_stamp", "started").collect())
    assert found == [(1, 0, 0), (1, 1000, 0), (1, 2800, 0), (1, 2800, 0), (1, 4601, 4601), (2, 2000, 2000)]


def test_neighbours_are_sorted_without_the_edges_of_other_partitions(spark):
    events = spark.createDataFrame([(u, t) for u in range(3) for t in (5, 9, 9)], "uid long, t long")
    found = neighbor_values(events, "t", ["t"], ["uid"])
    assert sorted((tuple(r)[1:] for r in found.where("uid = 1").collect()), key=str) == [(5, None, 9), (9, 5, 9), (9, 9, None)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Window [lag")    # the join comes after the window
