-- uses: race_rankings, distinct_entries, race_dates
SELECT athlete_id, race_id, event_id, event_std, race_date, row_number() OVER career::INT AS finish_no, net_time_ms,
       lag(net_time_ms) OVER career AS prev_net_ms,
       min(net_time_ms) OVER career AS best_before_ms,
       net_time_ms / best_before_ms AS ratio_to_best,
       best_before_ms IS NULL OR net_time_ms < best_before_ms AS is_personal_best
FROM race_rankings JOIN distinct_entries USING (athlete_id, race_id, event_id) JOIN race_dates USING (race_id)
WHERE net_time_ms > 0 AND event_std IN ('media', 'maraton') AND race_date IS NOT NULL
WINDOW career AS (PARTITION BY athlete_id, event_std ORDER BY race_date, race_id, event_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
