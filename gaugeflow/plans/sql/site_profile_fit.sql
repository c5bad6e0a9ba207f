-- The site profiles of 2022 and earlier.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT DISTINCT COLUMNS('^site_') FROM derived_features WHERE year <= 2022
