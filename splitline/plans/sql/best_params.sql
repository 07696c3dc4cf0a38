-- uses: knn_grid_scores
SELECT * EXCLUDE (is_best) FROM knn_grid_scores WHERE is_best
