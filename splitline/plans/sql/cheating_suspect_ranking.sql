-- uses: entry_checkpoints, odd_pace_legs, carried_chip_pairs, athlete_progression, duplicate_athletes
-- uses: gender_category_mismatches, race_rankings
WITH stretches AS (
    SELECT athlete_id, race_id, event_id, seq - lag(seq) OVER along - 1 AS n_skipped,
           net_time_ms - lag(net_time_ms) OVER along AS ms, distance_m - lag(distance_m) OVER along AS metres,
           last_value(net_time_ms) OVER along - first_value(net_time_ms) OVER along AS total_ms,
           last_value(distance_m) OVER along - first_value(distance_m) OVER along AS total_metres
    FROM entry_checkpoints
    WHERE net_time_ms IS NOT NULL
    WINDOW along AS (PARTITION BY athlete_id, race_id, event_id ORDER BY seq
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), leaps AS (
    SELECT athlete_id, race_id, event_id
    FROM athlete_progression LEFT JOIN duplicate_athletes USING (athlete_id)
    QUALIFY net_time_ms / min(net_time_ms) OVER (
        PARTITION BY coalesce(person_id, athlete_id), event_std ORDER BY race_date, race_id, event_id, athlete_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < 0.8
), signs (athlete_id, race_id, event_id, reason, points) AS (
    SELECT athlete_id, race_id, event_id, 'skipped_checkpoint', n_skipped FROM stretches WHERE n_skipped > 0
    UNION ALL
    SELECT athlete_id, race_id, event_id, 'short_cut', 5 FROM stretches
    WHERE n_skipped > 0 AND ms / nullif(metres, 0) < 0.7 * ((total_ms - ms) / nullif(total_metres - metres, 0))
    UNION ALL SELECT athlete_id, race_id, event_id, 'fast_leg', 3 FROM odd_pace_legs WHERE flag = 'fast'
    UNION ALL SELECT DISTINCT unnest([athlete_a, athlete_b]), race_id, event_id, 'carried_chip', 4
    FROM carried_chip_pairs
    UNION ALL SELECT athlete_id, race_id, event_id, 'leap_in_form', 2 FROM leaps
    UNION ALL SELECT athlete_id, race_id, event_id, 'wrong_category', 2 FROM gender_category_mismatches
), scored AS (
    SELECT race_id, athlete_id, event_id, coalesce(sum(points), 0)::BIGINT AS suspicion_score,
           coalesce(string_agg(DISTINCT reason, ',' ORDER BY reason), '') AS reasons
    FROM race_rankings LEFT JOIN signs USING (athlete_id, race_id, event_id)
    GROUP BY ALL
)
SELECT race_id, rank() OVER (PARTITION BY race_id ORDER BY suspicion_score DESC)::INT AS suspect_rank,
       athlete_id, event_id, suspicion_score, reasons
FROM scored
