"""League tables from match rows.

A match credits two teams.  Each match is unpivoted into two *sides*
(team, goals for, goals against, points) with one generator, then sides are
aggregated per team with partial aggregation and only the per-team totals
meet the teams table.  The teams table is filtered by that final join, so
its size never multiplies the match volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WIN, DRAW, LOSS = 3, 1, 0


def distinct_matches(games: DataFrame) -> DataFrame:
    """One row per ``Jogo_id`` (repeated rows are exact copies)."""
    return games.dropDuplicates(["Jogo_id"])


def side_points(gf: Column, ga: Column, win: int = WIN, draw: int = DRAW, loss: int = LOSS) -> Column:
    """Points of the side scoring ``gf`` against ``ga``; ``loss`` when a score is missing."""
    return (
        F.when(gf.isNull() | ga.isNull(), F.lit(loss))
        .when(gf > ga, F.lit(win))
        .when(gf == ga, F.lit(draw))
        .otherwise(F.lit(loss))
    )


def match_points(games: DataFrame, win: int = WIN, draw: int = DRAW, loss: int = LOSS) -> DataFrame:
    """Each match with ``home_points`` and ``away_points``; a missing score gives both ``loss``."""
    home, away = F.col("Gols_mandante"), F.col("Gols_Visitante")
    return distinct_matches(games).select(
        "Jogo_id",
        "Time_mandante",
        "Time_visitante",
        "Gols_mandante",
        "Gols_Visitante",
        side_points(home, away, win, draw, loss).alias("home_points"),
        side_points(away, home, win, draw, loss).alias("away_points"),
    )


def sides(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side: ``Jogo_id, Data_jogo, team_id, gf, ga, points``."""
    home = F.struct(
        F.col("Time_mandante").alias("team_id"),
        F.col("Gols_mandante").alias("gf"),
        F.col("Gols_Visitante").alias("ga"),
        F.col("home_points").alias("points"),
    )
    away = F.struct(
        F.col("Time_visitante").alias("team_id"),
        F.col("Gols_Visitante").alias("gf"),
        F.col("Gols_mandante").alias("ga"),
        F.col("away_points").alias("points"),
    )
    return matches.select("Jogo_id", "Data_jogo", F.inline(F.array(home, away)))


def _scored(games: DataFrame) -> DataFrame:
    home, away = F.col("Gols_mandante"), F.col("Gols_Visitante")
    return distinct_matches(games).withColumns(
        {
            "home_points": side_points(home, away, WIN, DRAW, LOSS),
            "away_points": side_points(away, home, WIN, DRAW, LOSS),
        }
    )


def _team_names(teams: DataFrame) -> DataFrame:
    return teams.select(F.col("Time_id").alias("team_id"), F.col("Time_nome").alias("team_name"))


def standings(teams: DataFrame, games: DataFrame, include_idle: bool = False) -> DataFrame:
    """Points per team, highest first, then by team id.

    Only sides whose team is in ``teams`` count; a team playing itself gets
    both sides' points.  ``include_idle=True`` lists every team, 0 points
    for teams without a match.
    """
    totals = sides(_scored(games)).groupBy("team_id").agg(F.sum("points").alias("points"))
    named = _team_names(teams)
    if include_idle:
        out = named.join(totals, "team_id", "left").withColumn(
            "points", F.coalesce("points", F.lit(0).cast("bigint"))
        )
    else:
        out = named.join(totals, "team_id", "inner")
    return out.select("team_id", "team_name", "points").orderBy(
        F.col("points").desc(), F.col("team_id").asc()
    )


def played_sides(games: DataFrame) -> DataFrame:
    """Sides of played matches: both scores known and two different teams."""
    played = _scored(games).where(
        F.col("Gols_mandante").isNotNull()
        & F.col("Gols_Visitante").isNotNull()
        & (F.col("Time_mandante") != F.col("Time_visitante"))
    )
    return sides(played)


def goal_difference_table(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Played, won, drawn, lost, goals and points per team of ``teams``."""
    s = played_sides(games)
    totals = s.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"),
        F.count(F.when(F.col("gf") > F.col("ga"), 1)).alias("won"),
        F.count(F.when(F.col("gf") == F.col("ga"), 1)).alias("drawn"),
        F.count(F.when(F.col("gf") < F.col("ga"), 1)).alias("lost"),
        F.sum(F.col("gf").cast("bigint")).alias("goals_for"),
        F.sum(F.col("ga").cast("bigint")).alias("goals_against"),
    )
    return (
        _team_names(teams)
        .join(totals, "team_id", "inner")
        .select(
            "team_id",
            "team_name",
            "played",
            "won",
            "drawn",
            "lost",
            "goals_for",
            "goals_against",
            (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
            (F.col("won") * WIN + F.col("drawn") * DRAW).alias("points"),
        )
        .orderBy(
            F.col("points").desc(),
            F.col("goal_difference").desc(),
            F.col("goals_for").desc(),
            F.col("team_id").asc(),
        )
    )


def recent_form(teams: DataFrame, games: DataFrame, n: int = 5) -> DataFrame:
    """Each team's last ``n`` played, dated matches as a W/D/L string (oldest first) and points.

    The per-team ``row_number() <= n`` filter runs as a group limit before
    the shuffle, so a team with many matches ships only ``n`` rows per task.
    """
    s = played_sides(games).where(F.col("Data_jogo").isNotNull())
    w = Window.partitionBy("team_id").orderBy(F.col("Data_jogo").desc(), F.col("Jogo_id").desc())
    last = s.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    letter = F.when(F.col("gf") > F.col("ga"), "W").when(F.col("gf") == F.col("ga"), "D").otherwise("L")
    per_team = last.groupBy("team_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("_r")).alias("_o"), letter.alias("l")))).alias("_m"),
        F.sum(F.when(letter == "W", WIN).when(letter == "D", DRAW).otherwise(LOSS)).cast("int").alias(
            "points_last5"
        ),
    )
    known = teams.select(F.col("Time_id").alias("team_id"))
    return per_team.join(known, "team_id", "left_semi").select(
        "team_id",
        F.array_join(F.transform("_m", lambda x: x["l"]), "").alias("form"),
        "points_last5",
    )


def head_to_head(teams: DataFrame, games: DataFrame) -> DataFrame:
    """Record between every pair of known teams that played each other."""
    m = _scored(games).where(
        F.col("Gols_mandante").isNotNull()
        & F.col("Gols_Visitante").isNotNull()
        & (F.col("Time_mandante") != F.col("Time_visitante"))
    )
    home_is_a = F.col("Time_mandante") < F.col("Time_visitante")
    goals_a = F.when(home_is_a, F.col("Gols_mandante")).otherwise(F.col("Gols_Visitante"))
    goals_b = F.when(home_is_a, F.col("Gols_Visitante")).otherwise(F.col("Gols_mandante"))
    pairs = m.select(
        F.least("Time_mandante", "Time_visitante").alias("team_a"),
        F.greatest("Time_mandante", "Time_visitante").alias("team_b"),
        goals_a.alias("ga_"),
        goals_b.alias("gb_"),
    ).groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("ga_") > F.col("gb_"), 1)).alias("wins_a"),
        F.count(F.when(F.col("ga_") < F.col("gb_"), 1)).alias("wins_b"),
        F.count(F.when(F.col("ga_") == F.col("gb_"), 1)).alias("draws"),
        F.sum(F.col("ga_").cast("bigint")).alias("goals_a"),
        F.sum(F.col("gb_").cast("bigint")).alias("goals_b"),
    )
    known = teams.select(F.col("Time_id").alias("_t"))
    return pairs.join(known, F.col("team_a") == F.col("_t"), "left_semi").join(
        known, F.col("team_b") == F.col("_t"), "left_semi"
    )
