-- uses: ranked_donors
SELECT athlete_id, race_id, event_id, split_name, donor_rank, donor_athlete_id, donor_event_id, donor_sec,
       round(distance, 9) AS distance
FROM ranked_donors
WHERE trial = 'race' AND donor_rank <= 5
