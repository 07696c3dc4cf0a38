-- uses: distinct_entries, current_athletes
SELECT athlete_id, race_id, event_id, bib, category, gender
FROM distinct_entries JOIN (SELECT athlete_id, lower(trim(gender, ' ')) AS gender FROM current_athletes)
     USING (athlete_id)
WHERE (category LIKE 'F-%' AND gender = 'male') OR (category LIKE 'M-%' AND gender = 'female')
