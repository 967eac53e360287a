"""How play shares move rows."""

from __future__ import annotations

from fantasy_spark.operators import participation as part


def test_play_shares_send_player_rows_once(spark):
    columns = "name string, teamName string, tag string, matchID long, game int"
    facts = spark.createDataFrame([("A", "T", "S1W1", 1, 1), ("A", "T", "S1W1", 1, 1), ("B", "T", "S1W1", 1, 2)], columns)
    shares = part.match_play_share(facts)
    assert sorted((r.name, r.playedMaps, r.totalMaps) for r in shares.collect()) == [("A", 1, 2), ("B", 1, 2)]
    plan = part.match_play_share(facts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 3
