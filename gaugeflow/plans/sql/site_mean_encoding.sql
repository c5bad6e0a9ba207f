-- The site encoding of the model rows.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT site_code, obs_date, encoded_site_code FROM derived_features
