-- uses: clock_gaps
SELECT race_id, event_id, athlete_a, athlete_b, count(*)::INT AS n_shared, max(gap_sec) AS max_gap_sec
FROM clock_gaps
GROUP BY ALL
HAVING count(*) >= 4 AND max(gap_sec) <= 1
