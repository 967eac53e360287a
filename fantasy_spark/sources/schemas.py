"""Declared schemas of every league source.

Each landed API response is stored one record per row; the nested parts of a
response keep their array-of-struct shape so that Spark reads them without
inference and unnests them with generators.  Stat name/value pairs stay an
array of structs rather than a map, because a name may repeat within one hero.
"""

from __future__ import annotations

from pyspark.sql import types as T

STAT = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())]
)
HERO = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("stats", T.ArrayType(STAT))]
)
MAP_PLAYER = T.StructType(
    [
        T.StructField("esports_player_id", T.LongType()),
        T.StructField("heroes", T.ArrayType(HERO)),
    ]
)
MAP_TEAM = T.StructType(
    [
        T.StructField("esports_team_id", T.LongType()),
        T.StructField("players", T.ArrayType(MAP_PLAYER)),
    ]
)

# One landed poll of one map's stats.
MAP_DOCS = T.StructType(
    [
        T.StructField("esports_match_id", T.LongType()),
        T.StructField("game_number", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("teams", T.ArrayType(MAP_TEAM)),
    ]
)

# The player ids of map documents alone: read with this schema, a scan skips heroes and stats.
MAP_DOC_PLAYERS = T.StructType(
    [
        T.StructField(
            "teams",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "players",
                            T.ArrayType(T.StructType([T.StructField("esports_player_id", T.LongType())])),
                        )
                    ]
                )
            ),
        )
    ]
)

# One landed poll of one match's detail: map wins per competitor and map states.
MATCH_DETAILS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField(
            "scores", T.ArrayType(T.StructType([T.StructField("value", T.IntegerType())]))
        ),
        T.StructField(
            "games",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("number", T.IntegerType()),
                        T.StructField("state", T.StringType()),
                    ]
                )
            ),
        ),
    ]
)

COMPETITOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("abbreviatedName", T.StringType()),
    ]
)

# Schedule feed: one record per match with its competitors in display order.
MATCH_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("startDate", T.LongType()),
        T.StructField("competitors", T.ArrayType(COMPETITOR)),
    ]
)

# Pro team feed.
TEAM_FEED = T.StructType([T.StructField("competitor", COMPETITOR)])

# Pro player feed with undated team memberships.
PLAYER_FEED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField(
            "teams",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "team", T.StructType([T.StructField("id", T.LongType())])
                        )
                    ]
                )
            ),
        ),
    ]
)

# The six per-10-minute rates of the season feed, in feed order.
SEASON_RATES = [
    "deaths_avg_per_10m",
    "eliminations_avg_per_10m",
    "final_blows_avg_per_10m",
    "healing_avg_per_10m",
    "hero_damage_avg_per_10m",
    "ultimates_earned_avg_per_10m",
]

# Season stat records, one per player.
SEASON_FEED = T.StructType(
    [
        T.StructField("playerId", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("teamId", T.LongType()),
        T.StructField("time_played_total", T.DoubleType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SEASON_RATES]
)

# Fantasy draft, kept by hand: upper-case handle and owner.
DRAFT_PICKS = T.StructType(
    [T.StructField("player", T.StringType()), T.StructField("fantasy_team", T.StringType())]
)

# Current fantasy rosters, kept by hand: handle in any case and owner.
ROSTERS = T.StructType(
    [T.StructField("player", T.StringType()), T.StructField("fantasyTeam", T.StringType())]
)

# League calendar: stage and week of each match; tag is S<stage>W<week>.
MATCH_STAGES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("stage", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("tag", T.StringType()),
    ]
)

SOURCES: dict[str, T.StructType] = {
    "map_docs": MAP_DOCS,
    "match_details": MATCH_DETAILS,
    "match_feed": MATCH_FEED,
    "team_feed": TEAM_FEED,
    "player_feed": PLAYER_FEED,
    "season_feed": SEASON_FEED,
    "draft_picks": DRAFT_PICKS,
    "rosters": ROSTERS,
    "match_stages": MATCH_STAGES,
}
