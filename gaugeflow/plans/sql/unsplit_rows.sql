-- All model rows as one data set that is its own training data.
-- uses: model_rows
SELECT *, 'train' AS split, true AS is_train, 0 AS series_no, 0 AS centroid_no FROM model_rows
