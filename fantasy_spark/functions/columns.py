"""Column expressions shared by the league jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label given to a player no fantasy owner holds, and to missing text fields
# of the owner-facing reports.
FREE_AGENT = "FreeAgent"

# Map stats that become columns of the wide fact table, in output order.
SCORED_STATS = ["eliminations", "damage", "healing", "deaths"]

# Scoring weights: half a point per elimination, one point per thousand damage
# and per thousand healing.  Deaths do not score.
ELIMINATION_WEIGHT = 0.5
PER_THOUSAND = 1000.0

# Decimal places at which fantasy points are compared for maxima and ranks, so
# that sums differing only in floating-point order tie.
POINTS_SCALE = 6


def normalize_name(col: str | Column) -> Column:
    """Player handles are matched across sources upper-cased, without trimming."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


def contest_label(team1: Column, team2: Column) -> Column:
    """'A vs. B'; null when either side is unknown (``concat`` keeps the null)."""
    return F.concat(team1, F.lit(" vs. "), team2)


def match_time(start_millis: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(F.col(start_millis) if isinstance(start_millis, str) else start_millis)


def hero_points(eliminations: Column, damage: Column, healing: Column) -> Column:
    """Fantasy points of one hero on one map."""
    return (
        eliminations * F.lit(ELIMINATION_WEIGHT)
        + damage / F.lit(PER_THOUSAND)
        + healing / F.lit(PER_THOUSAND)
    )


def points_per_10m(eliminations: Column, healing: Column, hero_damage: Column) -> Column:
    """Fantasy points per ten minutes from the season feed's rates."""
    return (
        eliminations * F.lit(ELIMINATION_WEIGHT)
        + healing / F.lit(PER_THOUSAND)
        + hero_damage / F.lit(PER_THOUSAND)
    )


def minutes_played(seconds: Column) -> Column:
    return seconds / F.lit(60.0)


def total_points(points10m: Column, minutes: Column) -> Column:
    """Points over all time played: the ten-minute rate times ten-minute spans."""
    return points10m * (minutes / F.lit(10.0))


def play_ratio(played: Column, total: Column) -> Column:
    """Share of the team's maps a player played, as a 0-1 fraction."""
    return F.try_divide(played.cast("double"), total.cast("double"))


def comparable_points(col: str | Column) -> Column:
    """Points rounded for equality and ordering of maxima and ranks."""
    return F.round(F.col(col) if isinstance(col, str) else col, POINTS_SCALE)


def or_free_agent(col: str | Column) -> Column:
    return F.coalesce(F.col(col) if isinstance(col, str) else col, F.lit(FREE_AGENT))


def exact_sum(col: str | Column) -> Column:
    """The sum of a group's values at ten decimal places; 0 without values.

    Floating-point sums depend on the order of addition, and match points often
    end on a half at the seventh decimal, so the order could decide how a sum
    rounds at six places and with it which rows tie.  A decimal sum is the same
    in any order and is combined before the shuffle.
    """
    value = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(value.cast("decimal(28,10)")).cast("double"), F.lit(0.0))


def exact_sum_sql(col: str) -> str:
    """The same sum in DuckDB SQL, for reference statements."""
    return f"coalesce(CAST(sum(CAST({col} AS DECIMAL(28,10))) AS DOUBLE), 0)"
