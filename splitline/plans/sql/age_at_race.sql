-- uses: distinct_entries, race_dates, current_athletes
SELECT athlete_id, race_id, event_id, race_date, born_on AS birthdate,
       (epoch_us(race_date) - epoch_us(born_on::TIMESTAMP)) / 1e6 / (365.25 * 86400) AS age_at_race
FROM distinct_entries LEFT JOIN race_dates USING (race_id) LEFT JOIN current_athletes USING (athlete_id)
