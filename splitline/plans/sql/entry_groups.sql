-- Each entry's gender and decade of age.
-- uses: age_at_race, current_athletes
SELECT athlete_id, race_id, event_id,
       CASE WHEN lower(trim(a.gender, ' ')) IN ('female', 'male', 'mixed') THEN lower(trim(a.gender, ' '))
            ELSE 'unknown' END AS gender,
       CASE WHEN e.age_at_race >= 0 AND e.age_at_race < 100 THEN 10 * floor(e.age_at_race / 10)
            ELSE -1 END::INT AS age_decade
FROM age_at_race e LEFT JOIN current_athletes a USING (athlete_id)
