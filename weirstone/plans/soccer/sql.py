"""Independent DuckDB SQL reference implementations of the soccer queries, used in tests."""

from weirstone.sources.sql import CSV_LINES

_IS_GOAL = "coalesce(list_contains([tag.id FOR tag IN tags], 101), false)"

_SHOTS = f"""
shots AS (
    SELECT
        e.id, e.player_id, e.team_id, e.match_id, e.event_name, c.name AS competition_name,
        CASE WHEN c.name = 'World Cup' THEN 'holdout' WHEN c.name IS NOT NULL THEN 'train' END AS split,
        sub_event_name AS shot_type,
        {_IS_GOAL} AS is_goal,
        (100 - positions[1].x) * 105 / 100 AS dx,
        (60 - positions[1].y) * 68 / 100 AS dy,
        sqrt(dx * dx + dy * dy) AS shot_distance,
        degrees(atan2(7.32 * dx, dx * dx + dy * dy - 3.66 * 3.66)) AS shot_angle,
        CASE WHEN isfinite(event_sec) THEN ceil(event_sec / 60)::BIGINT END
            + CASE match_period WHEN '1H' THEN 0 WHEN '2H' THEN 45 WHEN 'E1' THEN 90 WHEN 'E2' THEN 105 ELSE 120 END
            AS match_minute
    FROM match_events e
    LEFT JOIN soccer_matches m ON m.wy_id = e.match_id
    LEFT JOIN soccer_competitions c ON c.wy_id = m.competition_id
    WHERE event_name = 'Shot' OR (event_name = 'Free Kick' AND sub_event_name IN ('Free kick shot', 'Penalty'))
)"""

_PENALTY_RANKING = f"""
SELECT
    player_id, any_value(first_name || ' ' || last_name) AS player_name, count(*) AS num_pk_att,
    count(*) FILTER ({_IS_GOAL}) AS num_pk_goals, num_pk_goals / num_pk_att AS pk_success_rate
FROM counted LEFT JOIN soccer_players ON wy_id = player_id
WHERE event_name = 'Free Kick' AND sub_event_name = 'Penalty'
GROUP BY player_id
HAVING count(*) >= 5"""

PENALTY_SUCCESS = f"WITH counted AS (FROM match_events) {_PENALTY_RANKING}"

PENALTY_SUCCESS_OF_DISTINCT_EVENTS = (
    f"WITH counted AS (SELECT DISTINCT ON (id) * FROM match_events) {_PENALTY_RANKING}"
)

SHOTS_WITH_CONTEXT = f"WITH {_SHOTS} FROM shots"

SHOT_FEATURES = f"""
WITH {_SHOTS}
SELECT id, split, shot_type, is_goal, shot_distance, shot_angle, match_minute FROM shots"""

SHOT_DISTANCE_HISTOGRAM = f"""
WITH {_SHOTS}
SELECT
    floor(shot_distance + 0.5)::BIGINT AS shot_dist_round0, count(*) AS num_shots,
    count(*) FILTER (is_goal) AS num_goals, num_goals / num_shots AS goal_pct
FROM shots WHERE shot_distance <= 50 GROUP BY 1"""

GOALS_BY_MATCH_MINUTE = f"""
WITH {_SHOTS}
SELECT
    competition_name, match_minute, count(*) AS num_shots, count(*) FILTER (is_goal) AS num_goals,
    num_goals / num_shots AS goal_pct
FROM shots GROUP BY 1, 2"""

CLEAR_CHANCES = f"""
WITH {_SHOTS}
SELECT team_id, count(*) AS num_shots, count(*) FILTER (is_goal) AS num_goals, avg(shot_distance) AS mean_distance
FROM shots WHERE event_name = 'Shot' AND shot_angle >= 30 GROUP BY 1"""

EVENT_TAG_COUNTS = f"""
WITH {CSV_LINES},
listed AS (
    SELECT try_cast(fields[1] AS BIGINT) AS tag_id, min(fields[2]) AS tag_name
    FROM csv_lines WHERE file_name = 'soccer/tag_names.csv' AND line_no > 1 GROUP BY 1
),
tagged AS (SELECT id, event_name, unnest([tag.id FOR tag IN tags]) AS tag_id FROM match_events)
SELECT event_name, tag_id, tag_name, count(*) AS tag_count, count(DISTINCT id) AS event_count
FROM tagged LEFT JOIN listed USING (tag_id) GROUP BY ALL"""
