-- The lags of the model rows.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT site_code, obs_date, gage_height, COLUMNS('^gage_height_lag_') FROM derived_features
