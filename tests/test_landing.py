"""Importing landed JSON responses and hand-kept CSV lists."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from fantasy_spark import jobs
from fantasy_spark.sources.landing import import_landed, import_lists
from fantasy_spark.sources.tables import LeagueTables
from tests.league_builder import millis


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_landed_files_become_tables_and_malformed_ones_are_kept_apart(spark, tmp_path):
    # A made-up league of one concluded match; the file cut.json is cut off on purpose.
    landing = tmp_path / "landing"
    stats = [{"name": "eliminations", "value": 10.0}, {"name": "damage", "value": 2000.0}]
    teams = [{"esports_team_id": 1, "players": [{"esports_player_id": 7, "heroes": [{"name": "ana", "stats": stats}]}]}]
    poll = {"esports_match_id": 10, "game_number": 1, "fetched_at": "2031-02-14T21:00:00.123456Z", "teams": teams}
    write(landing / "map_docs/10-1.json", json.dumps(poll, indent=2))
    write(landing / "map_docs/cut.json", json.dumps(poll, indent=2)[:90])
    write(landing / "map_docs/blank.json", "\n")
    detail = {"id": 10, "fetched_at": "2031-02-14T22:00:00Z", "scores": [{"value": 1}, {"value": 0}],
              "games": [{"number": 1, "state": "CONCLUDED"}]}
    write(landing / "match_details/10.json", json.dumps(detail))
    sides = [{"id": 1, "name": "Alpha", "abbreviatedName": "ALP"}, {"id": 2, "name": "Beta", "abbreviatedName": "BET"}]
    write(landing / "match_feed/all.json", json.dumps({"content": [{"id": 10, "startDate": millis(0), "competitors": sides}]}))
    write(landing / "team_feed/all.json", json.dumps({"competitors": [{"competitor": s} for s in sides]}))
    write(landing / "player_feed/all.json", json.dumps({"content": [{"id": 7, "name": "Pipa", "teams": [{"team": {"id": 1}}]}]}))
    write(landing / "season_feed/all.json", json.dumps({"data": []}))
    write(landing / "match_stages.csv", "id,stage,week,tag\n10,1,1,S1W1\n")
    write(landing / "rosters.csv", "player,fantasyTeam\npipa,Hawks\n")
    write(landing / "draft_picks.csv", "Player,Fantasy Team,\nPIPA,Hawks,\n")

    tables = str(tmp_path / "tables")
    malformed = import_landed(spark, str(landing), tables).collect()
    assert [(r.source, r.file.rsplit("/", 1)[-1], len(r.text)) for r in malformed] == [("map_docs", "cut.json", 90)]
    facts = jobs.hero_facts(spark, tables).select("name", "matchID", "game", "hero", "points", "abbrev", "tag")
    assert [tuple(r) for r in facts.collect()] == [("PIPA", 10, 1, "ana", 7.0, "ALP", "S1W1")]
    owners = jobs.owner_weekly_points(spark, tables)
    assert [tuple(r) for r in owners.collect()] == [("Hawks", "S1W1", 7.0, 1)]


def test_lists_keep_values_as_written_and_set_spoiled_lines_apart(spark, tmp_path):
    # Made-up lists with quotes, line breaks, empty values and lines that lost a field.
    write(tmp_path / "draft_picks.csv", 'Player,Fantasy Team,\n"A ""x"" B", Otters ,\n"",Rams,\nLOST\n"two\nlines","a,b",\n')
    write(tmp_path / "rosters.csv", "player,fantasyTeam\r\nÉlan ,Otters\r\nhalf\r\nann,Rams\r\n")
    write(tmp_path / "match_stages.csv", "id,stage,week,tag\n9007199254740993,1,1,S1W1\nten,1,1,S1W1\n12,1,2,S1W2\n")
    tables = str(tmp_path / "tables")
    spoiled = import_lists(spark, str(tmp_path), tables).collect()
    assert sorted((r.source, r.file.rsplit("/", 1)[-1], r.text) for r in spoiled) == [
        ("draft_picks", "draft_picks.csv", "LOST"),
        ("match_stages", "match_stages.csv", "ten,1,1,S1W1"),
        ("rosters", "rosters.csv", "half"),
    ]
    t = LeagueTables(spark, tables)
    assert {tuple(r) for r in t.draft_picks.collect()} == {('A "x" B', " Otters "), ("", "Rams"), ("two\nlines", "a,b")}
    assert {tuple(r) for r in t.rosters.collect()} == {("Élan ", "Otters"), ("ann", "Rams")}
    assert {r.id for r in t.match_stages.collect()} == {9007199254740993, 12}
