-- The cells of complete rows in each trial, with the hidden ones marked. `fresh` is `race` with another seed.
-- uses: pooled_cells
WITH trials (trial, pooling, seed) AS (
    VALUES ('race', 'race', 42), ('fresh', 'race', 43), ('half', 'half', 42), ('all', 'all', 42)
), complete AS (
    SELECT *, concat_ws('|', athlete_id, race_id, event_id) AS key_text
    FROM pooled_cells JOIN trials USING (pooling)
    QUALIFY count(*) OVER (PARTITION BY trial, athlete_id, race_id, event_id) = 5
), drawn AS (
    SELECT *,
           count(*) OVER (PARTITION BY trial, pool, split_name) AS n_rows,
           row_number() OVER (PARTITION BY trial, pool, split_name
                              ORDER BY md5(seed || '|row|' || key_text), athlete_id, race_id, event_id) AS draw_no,
           ('0x' || left(md5(seed || '|col|' || key_text), 15))::BIGINT % 5 AS drawn_column
    FROM complete
)
SELECT *,
       draw_no <= greatest(1, floor(0.05::DOUBLE * n_rows))
           AND split_name = ['5K', '10K', '15K', '20K', 'Meta'][drawn_column + 1] AS is_hidden
FROM drawn
