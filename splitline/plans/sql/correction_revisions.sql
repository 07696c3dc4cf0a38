-- uses: time_attempts
SELECT athlete_id, race_id, event_id, split_name, count(*) AS n_attempts, count(DISTINCT time_ms) AS n_values,
       arg_min(time_ms, attempt_no) AS first_time_ms, arg_max(time_ms, attempt_no) AS last_time_ms,
       max(time_ms) - min(time_ms) AS spread_ms
FROM time_attempts
GROUP BY ALL
HAVING count(*) >= 2
