-- uses: current_passings, distinct_entries
WITH stray AS (
    SELECT athlete_id, race_id, event_id, split_name, net_time_ms,
           CASE WHEN has_entry THEN 'off_course' ELSE 'no_entry' END AS reason,
           CASE WHEN has_entry THEN event_id ELSE sole_event END AS likely_event_id
    FROM current_passings
    LEFT JOIN (SELECT athlete_id, race_id, event_id, true AS has_entry FROM distinct_entries)
        USING (athlete_id, race_id, event_id)
    LEFT JOIN (SELECT athlete_id, race_id, min(event_id) AS sole_event FROM distinct_entries
               GROUP BY ALL HAVING count(*) = 1) USING (athlete_id, race_id)
    LEFT JOIN (SELECT DISTINCT event_id, split_name, true AS is_on_course FROM course_splits)
        USING (event_id, split_name)
    WHERE has_entry IS NULL OR is_on_course IS NULL
), placed AS (
    SELECT *, (SELECT CASE WHEN count(DISTINCT c.split_name) = 1 THEN min(c.split_name) END FROM course_splits c
               WHERE c.event_id = likely_event_id AND lower(trim(c.split_name, ' ')) = lower(trim(s.split_name, ' '))
              ) AS likely_split_name
    FROM stray s
)
SELECT *, net_time_ms IS NOT NULL AND likely_split_name IS NOT NULL AND NOT EXISTS (
           FROM current_passings p
           WHERE p.athlete_id = s.athlete_id AND p.race_id = s.race_id AND p.event_id = likely_event_id
             AND p.split_name = likely_split_name AND p.net_time_ms IS NOT NULL
       ) AS fills_gap
FROM placed s
