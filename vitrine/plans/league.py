"""League jobs over the ``teams`` and ``games`` tables under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import league as ops
from vitrine.sources.tables import read_table


def match_points(spark: SparkSession, base: str) -> DataFrame:
    """Points of the home and away side of each match."""
    return ops.match_points(read_table(spark, base, "games"))


def league_standings(spark: SparkSession, base: str) -> DataFrame:
    """Total points per team that has played, highest first."""
    return ops.standings(read_table(spark, base, "teams"), read_table(spark, base, "games"))


def league_standings_all_teams(spark: SparkSession, base: str) -> DataFrame:
    """Total points of every registered team, idle teams at zero."""
    return ops.standings(
        read_table(spark, base, "teams"), read_table(spark, base, "games"), include_idle=True
    )


def standings_goal_difference(spark: SparkSession, base: str) -> DataFrame:
    """Full table: played, won, drawn, lost, goals and points."""
    return ops.goal_difference_table(read_table(spark, base, "teams"), read_table(spark, base, "games"))


def team_form_last5(spark: SparkSession, base: str) -> DataFrame:
    """Results of each team's five most recent played matches."""
    return ops.recent_form(read_table(spark, base, "teams"), read_table(spark, base, "games"), n=5)


def head_to_head(spark: SparkSession, base: str) -> DataFrame:
    """Record between every pair of teams that met."""
    return ops.head_to_head(read_table(spark, base, "teams"), read_table(spark, base, "games"))


# ------------------------------------------------------------ reference SQL
# DuckDB SQL over the raw tables registered as views under their own names.

_SCORED = """WITH g AS (SELECT DISTINCT ON (Jogo_id) * FROM games ORDER BY Jogo_id),
m AS (SELECT *,
        CASE WHEN Gols_mandante IS NULL OR Gols_Visitante IS NULL THEN 0
             WHEN Gols_mandante > Gols_Visitante THEN 3 WHEN Gols_mandante = Gols_Visitante THEN 1
             ELSE 0 END AS home_points,
        CASE WHEN Gols_mandante IS NULL OR Gols_Visitante IS NULL THEN 0
             WHEN Gols_Visitante > Gols_mandante THEN 3 WHEN Gols_mandante = Gols_Visitante THEN 1
             ELSE 0 END AS away_points
      FROM g),
sd AS (SELECT Jogo_id, Data_jogo, Time_mandante AS team_id, Gols_mandante AS gf, Gols_Visitante AS ga,
              home_points AS points FROM m
       UNION ALL
       SELECT Jogo_id, Data_jogo, Time_visitante, Gols_Visitante, Gols_mandante, away_points FROM m)"""

MATCH_POINTS_SQL = f"""{_SCORED}
SELECT Jogo_id, Time_mandante, Time_visitante, Gols_mandante, Gols_Visitante,
       home_points::INTEGER AS home_points, away_points::INTEGER AS away_points FROM m
"""

LEAGUE_STANDINGS_SQL = f"""{_SCORED}
SELECT t.Time_id AS team_id, t.Time_nome AS team_name, sum(sd.points)::BIGINT AS points
FROM sd JOIN teams t ON t.Time_id = sd.team_id GROUP BY 1, 2 ORDER BY points DESC, team_id
"""

LEAGUE_STANDINGS_ALL_TEAMS_SQL = f"""{_SCORED}
SELECT t.Time_id AS team_id, t.Time_nome AS team_name, coalesce(sum(sd.points), 0)::BIGINT AS points
FROM teams t LEFT JOIN sd ON t.Time_id = sd.team_id GROUP BY 1, 2 ORDER BY points DESC, team_id
"""

_PLAYED = f"""{_SCORED},
ps AS (SELECT sd.* FROM sd JOIN m USING (Jogo_id)
       WHERE m.Gols_mandante IS NOT NULL AND m.Gols_Visitante IS NOT NULL
         AND m.Time_mandante <> m.Time_visitante)"""

STANDINGS_GOAL_DIFFERENCE_SQL = f"""{_PLAYED},
a AS (SELECT team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
             count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
             sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
      FROM ps GROUP BY 1)
SELECT a.team_id, t.Time_nome AS team_name, played, won, drawn, lost, goals_for, goals_against,
       goals_for - goals_against AS goal_difference, 3 * won + drawn AS points
FROM a JOIN teams t ON t.Time_id = a.team_id
ORDER BY points DESC, goal_difference DESC, goals_for DESC, team_id
"""

TEAM_FORM_LAST5_SQL = f"""{_PLAYED},
r AS (SELECT *, row_number() OVER (PARTITION BY team_id ORDER BY Data_jogo DESC, Jogo_id DESC) AS rn
      FROM ps WHERE Data_jogo IS NOT NULL AND team_id IN (SELECT Time_id FROM teams))
SELECT team_id,
       string_agg(CASE WHEN gf > ga THEN 'W' WHEN gf = ga THEN 'D' ELSE 'L' END, '' ORDER BY rn DESC) AS form,
       sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END)::INTEGER AS points_last5
FROM r WHERE rn <= 5 GROUP BY 1
"""

HEAD_TO_HEAD_SQL = f"""{_SCORED},
p AS (SELECT least(Time_mandante, Time_visitante) AS team_a, greatest(Time_mandante, Time_visitante) AS team_b,
             CASE WHEN Time_mandante < Time_visitante THEN Gols_mandante ELSE Gols_Visitante END AS ga_,
             CASE WHEN Time_mandante < Time_visitante THEN Gols_Visitante ELSE Gols_mandante END AS gb_
      FROM m WHERE Gols_mandante IS NOT NULL AND Gols_Visitante IS NOT NULL
        AND Time_mandante <> Time_visitante)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga_ > gb_) AS wins_a,
       count(*) FILTER (WHERE ga_ < gb_) AS wins_b, count(*) FILTER (WHERE ga_ = gb_) AS draws,
       sum(ga_)::BIGINT AS goals_a, sum(gb_)::BIGINT AS goals_b
FROM p WHERE team_a IN (SELECT Time_id FROM teams) AND team_b IN (SELECT Time_id FROM teams)
GROUP BY 1, 2
"""
