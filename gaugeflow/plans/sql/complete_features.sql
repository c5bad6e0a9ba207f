-- The feature rows that have seven earlier rows, with 0 for every other missing input.
-- uses: derived_features
SELECT site_code, obs_date, discharge, gage_height,
       coalesce(stream_elevation, 0) AS stream_elevation, temperature, dissolved_oxygen,
       latitude, longitude, state_code,
       coalesce(COLUMNS(f.* EXCLUDE (site_code, obs_date, discharge, gage_height, stream_elevation,
                                     temperature, dissolved_oxygen, split)), 0),
       split
FROM derived_features f LEFT JOIN site_locations USING (site_code)
WHERE gage_height_lag_1 IS NOT NULL AND gage_height_lag_7 IS NOT NULL
