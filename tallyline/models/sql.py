"""Reference DuckDB SQL for the rolling predictors over the input tables, used by the tests."""

from tallyline.schemas import TEAM_STATISTICS

TEAM_ROLLING_PREDICTORS = f"""
WITH sides AS (
    SELECT game_id, season, game_date, 'home' AS side, home_team_id AS team_id,
        home.pts > away.pts AS won, home AS own FROM game_results WHERE home.pts <> away.pts
    UNION ALL
    SELECT game_id, season, game_date, 'away', away_team_id, home.pts < away.pts, away
    FROM game_results WHERE home.pts <> away.pts),
histories AS (
    SELECT g.game_id, g.side, g.team_id, g.won, p.won AS had_won, p.own
    FROM sides g LEFT JOIN sides p
        ON p.team_id = g.team_id AND p.season = g.season AND p.game_date < g.game_date
    QUALIFY row_number() OVER (
        PARTITION BY g.game_id, g.side
        ORDER BY p.game_date DESC, p.game_id DESC, p.side DESC) <= 10)
SELECT game_id, side, team_id, won, count(had_won)::INT AS prior_games,
    avg(had_won::INT) AS win_share,
    {", ".join(f"avg(own.{name}) AS avg_{name}" for name in TEAM_STATISTICS)}
FROM histories GROUP BY 1, 2, 3, 4"""
