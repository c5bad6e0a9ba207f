-- The rows of the balanced splits, each split a data set of its own.
-- uses: model_rows, balanced_split
SELECT m.*, split, split = 'train' AS is_train, split AS series_no, split AS centroid_no
FROM model_rows m JOIN balanced_split USING (site_code, obs_date)
