WITH paused AS (
    SELECT *, epoch_us(logged_at) - epoch_us(lag(logged_at) OVER (PARTITION BY race_id ORDER BY logged_at)) AS pause_us
    FROM (SELECT DISTINCT * FROM issues WHERE logged_at IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (pause_us > 1800000000) OVER (PARTITION BY race_id ORDER BY logged_at) AS session_no
    FROM paused
)
SELECT race_id, min(logged_at) AS first_at, max(logged_at) AS last_at, count(*) AS n_issues,
       count(*) FILTER (issue_type = 'athleteTime') AS n_time_issues, count(DISTINCT athlete_id) AS n_athletes
FROM numbered
GROUP BY race_id, session_no
