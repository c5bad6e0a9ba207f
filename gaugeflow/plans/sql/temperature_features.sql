-- The temperature features of the model rows.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT site_code, obs_date, temperature_lag_1, temperature_rolling_7, temp_above_freezing
FROM derived_features
