-- uses: current_passings, complete_entries
WITH partners AS (
    SELECT p.race_id, count(e.race_id) AS n_any_race, count(*) FILTER (e.race_id = p.race_id) AS n_own_race
    FROM current_passings p LEFT JOIN complete_entries e USING (athlete_id, event_id)
    GROUP BY p.race_id, p.athlete_id, p.event_id, p.split_name
)
SELECT race_id, count(*) AS n_passings, sum(n_any_race)::BIGINT AS n_by_event, sum(n_own_race)::BIGINT AS n_by_entry,
       count(*) FILTER (n_any_race > 0 AND n_own_race = 0) AS n_admitted_wrongly
FROM partners
GROUP BY ALL
