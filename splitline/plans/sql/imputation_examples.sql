-- uses: holdout_imputations
SELECT race_id, split_name,
       row_number() OVER (PARTITION BY race_id, split_name
                          ORDER BY md5(concat_ws('|', '42|sample', athlete_id, race_id, event_id)),
                                   athlete_id, event_id)::INT AS example_no,
       athlete_id, event_id, true_sec, imputed_sec
FROM holdout_imputations
WHERE imputed_sec IS NOT NULL
QUALIFY example_no <= 5
