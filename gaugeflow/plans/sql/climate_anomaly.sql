-- The climatology and the anomaly of the model rows.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT site_code, obs_date, gage_height, COLUMNS('^gage_h_climate_'),
       gage_height_anomaly, gage_height_z_score
FROM derived_features
