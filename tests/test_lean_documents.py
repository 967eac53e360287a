"""Documents are cut down to the stats that are needed."""

from __future__ import annotations

import datetime as dt

from fantasy_spark.operators import documents as docs
from fantasy_spark.sources.schemas import MAP_DOCS


def document(spark, heroes):
    """One made-up poll of map 1 of match 10, with one player."""
    teams = [{"esports_team_id": 1, "players": [{"esports_player_id": 7, "heroes": [
        {"name": hero, "stats": [{"name": n, "value": v} for n, v in stats]} for hero, stats in heroes.items()
    ]}]}]
    return spark.createDataFrame([(10, 1, dt.datetime(2031, 2, 14), teams)], MAP_DOCS)


def test_documents_keep_only_what_the_wide_stats_need(spark):
    map_docs = document(spark, {
        "ana": [("shielding", 5.0), ("damage", 2.0), ("damage", 4.0), ("healing", None)],
        "mei": [(None, 1.0), ("shielding", 5.0), ("objective_time", 6.0)],
        "zen": [("damage", None), (None, 3.0)],
        "ash": [("damage", None)],
    })
    full = docs.hero_stat_lines(docs.current_docs(map_docs))
    lean = docs.hero_stat_lines(docs.current_docs(map_docs, docs.SCORED_STATS))
    assert sorted((r.hero, r.stat, r.value) for r in lean.collect() if r.stat) == [
        ("ana", "damage", 2.0), ("ana", "damage", 4.0), ("mei", "shielding", 5.0)
    ]
    wide = sorted(docs.hero_stat_pivot(full).collect())
    assert sorted(docs.hero_stat_pivot(lean).collect()) == wide and [r.damage for r in wide] == [3.0, 0.0]
