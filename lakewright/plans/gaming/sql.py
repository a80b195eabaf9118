"""DuckDB reference queries that define the expected output of the gaming jobs."""

from lakewright.functions.sql import count_where

_VALID_EVENTS = """
counted AS (
    SELECT DISTINCT *, CASE WHEN isfinite(value) THEN value END AS points
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)"""

PLAYER_STATS_STREAM = f"""
WITH {_VALID_EVENTS}
SELECT user_id, count(*) AS event_count, {count_where("event_type = 'purchase'")} AS purchases,
       {count_where("event_type = 'error'")} AS errors, sum(points) AS total_value, max(points) AS best_value,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM counted GROUP BY user_id
"""

PLAYER_SESSIONS = f"""
WITH {_VALID_EVENTS},
marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM counted
),
numbered AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count, sum(points) AS total_value
FROM numbered GROUP BY user_id, session_no
"""

PLAYER_COHORTS = f"""
WITH {_VALID_EVENTS},
players AS (SELECT user_id, min(ts)::DATE AS cohort_date FROM counted GROUP BY ALL),
cohorts AS (SELECT cohort_date, count(*) AS cohort_size FROM players GROUP BY ALL)
SELECT cohort_date, (ts::DATE - cohort_date)::INTEGER AS age_days, count(DISTINCT user_id) AS active_players,
       cohort_size, active_players / cohort_size AS retention
FROM counted JOIN players USING (user_id) JOIN cohorts USING (cohort_date) GROUP BY cohort_date, age_days, cohort_size
"""

TOURNAMENT_STANDINGS = """
WITH settled AS (
    SELECT * FROM match_results QUALIFY row_number() OVER (
        PARTITION BY tournament_id, round_no, match_no ORDER BY reported_at DESC, result_id DESC
    ) = 1
),
sides AS (
    SELECT *, unnest([player_a, player_b]) AS player_id, unnest([player_b, player_a]) AS opponent_id FROM settled
),
played AS (
    SELECT *, CASE winner_id WHEN player_id THEN 'won' WHEN opponent_id THEN 'lost' ELSE 'open' END AS outcome,
           row_number() OVER (PARTITION BY tournament_id, player_id ORDER BY round_no DESC, match_no DESC) AS from_last
    FROM sides WHERE player_id IS NOT NULL
)
SELECT tournament_id, player_id, count(opponent_id) FILTER (WHERE outcome = 'won') OVER career AS matches_won,
       stage AS last_stage,
       CASE WHEN outcome = 'lost' THEN 'eliminated' WHEN outcome = 'won' AND stage = 'final' THEN 'champion'
            ELSE 'in play' END AS standing,
       if(outcome = 'lost', opponent_id, NULL) AS lost_to,
       CASE WHEN standing = 'champion' THEN 1 WHEN standing = 'eliminated' THEN
            CASE stage WHEN 'final' THEN 2 WHEN 'semi-final' THEN 3 WHEN 'quarter-final' THEN 5
                 ELSE try_cast(stage[10:] AS BIGINT) // 2 + 1 END END AS final_rank,
       bool_or(outcome = 'lost' AND from_last > 1) OVER career AS disputed
FROM played WINDOW career AS (PARTITION BY tournament_id, player_id) QUALIFY from_last = 1
"""
