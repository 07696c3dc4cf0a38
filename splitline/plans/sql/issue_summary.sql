-- uses: race_dates
WITH logged AS (
    SELECT DISTINCT * REPLACE (coalesce(issue_type, 'unknown') AS issue_type) FROM issues
), times_set AS (
    SELECT issue_no, count(time_ms) AS n_times FROM (SELECT DISTINCT * FROM issue_times) GROUP BY ALL
), records AS (
    SELECT *, count(issue_id) OVER (PARTITION BY race_id, issue_type, issue_id) AS action_size
    FROM logged LEFT JOIN times_set USING (issue_no) LEFT JOIN race_dates USING (race_id)
)
SELECT race_id, issue_type, count(*) AS n_issues, count(DISTINCT issue_id) AS n_actions,
       count(DISTINCT athlete_id) AS n_athletes, max(action_size) AS largest_action,
       coalesce(sum(n_times), 0)::BIGINT AS n_times_set,
       median((epoch_us(logged_at) - epoch_us(race_date)) / 3.6e9) AS median_delay_hours
FROM records
GROUP BY ALL
