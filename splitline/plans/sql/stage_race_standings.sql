-- uses: distinct_entries, race_rankings
WITH rides AS (
    SELECT race_id, athlete_id, time_ms, count(DISTINCT event_id) OVER (PARTITION BY race_id)::INT AS n_stages
    FROM distinct_entries LEFT JOIN race_rankings USING (athlete_id, race_id, event_id)
    WHERE event_std = 'etapa'
), riders AS (
    SELECT race_id, athlete_id, n_stages, count(time_ms)::INT AS n_completed, sum(time_ms)::BIGINT AS total_ms
    FROM rides
    GROUP BY ALL
)
SELECT *, CASE WHEN n_completed = n_stages THEN rank() OVER peers END::INT AS general_rank,
       CASE WHEN n_completed = n_stages THEN total_ms - min(total_ms) OVER peers END AS gap_ms
FROM riders
WINDOW peers AS (PARTITION BY race_id, n_completed ORDER BY total_ms)
