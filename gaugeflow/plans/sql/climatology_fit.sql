-- The climatology of 2022 and earlier.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT site_code, day_of_year, count(*) AS observations, min(COLUMNS('^gage_h_climate_'))
FROM derived_features WHERE year <= 2022
GROUP BY site_code, day_of_year
