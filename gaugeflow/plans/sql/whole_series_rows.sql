-- The model rows as one series per site, trained on 2022 and earlier.
-- uses: model_rows
SELECT *, year(obs_date) <= 2022 AS is_train, 0 AS series_no, 0 AS centroid_no FROM model_rows
