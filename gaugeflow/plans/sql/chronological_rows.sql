-- The rows of the chronological splits, each split a data set of its own.
-- uses: model_rows, chronological_split
SELECT m.*, split, split = 'train' AS is_train, split AS series_no, split AS centroid_no
FROM model_rows m JOIN chronological_split USING (site_code, obs_date)
