-- The rolling statistics of the model rows.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT site_code, obs_date, COLUMNS('^gage_height_rolling_') FROM derived_features
