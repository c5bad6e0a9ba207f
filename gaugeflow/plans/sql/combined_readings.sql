-- Instantaneous flow, stage and elevation, and daily sediment.
-- uses: instant_values_scan, daily_values_scan
SELECT response_id, series_pos, value_pos, 'iv' AS feed, site_code, obs_date, date_time,
       parameter_code, parameter_name, reading
FROM instant_values_scan WHERE parameter_code IN ('00060', '00065', '63160')
UNION ALL BY NAME
SELECT *, 'dv' AS feed FROM daily_values_scan WHERE parameter_code IN ('80154', '80155')
