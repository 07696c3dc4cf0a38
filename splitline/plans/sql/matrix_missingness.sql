-- uses: split_matrix
SELECT race_id,
       count(*) AS n_rows,
       count(*) - count(seg_5k + seg_10k + seg_15k + seg_20k + seg_meta) AS n_rows_with_gap,
       count(seg_5k + seg_10k + seg_15k + seg_20k + seg_meta) AS n_complete,
       count(*) - count(seg_5k) AS missing_5k,
       count(*) - count(seg_10k) AS missing_10k,
       count(*) - count(seg_15k) AS missing_15k,
       count(*) - count(seg_20k) AS missing_20k,
       count(*) - count(seg_meta) AS missing_meta
FROM split_matrix
GROUP BY ALL
