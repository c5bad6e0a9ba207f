-- The lag and rolling features once all daily records have arrived.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT site_code, obs_date, COLUMNS('^gage_height_(lag|rolling)_') FROM derived_features
