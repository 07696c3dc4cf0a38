-- uses: current_athletes
SELECT athlete_id, min(athlete_id) OVER person AS person_id, count(*) OVER person AS n_ids
FROM current_athletes
WHERE trim(first_name, ' ') <> '' AND trim(surname, ' ') <> '' AND born_on IS NOT NULL
WINDOW person AS (PARTITION BY lower(trim(first_name, ' ')), lower(trim(surname, ' ')), born_on)
QUALIFY n_ids >= 2
