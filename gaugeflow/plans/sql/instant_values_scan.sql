-- The valid readings of the instantaneous feed.
-- uses: response_entries
SELECT response_id, series_pos, value_pos, site_code, obs_date, date_time, parameter_code,
       parameter_name, reading
FROM response_entries WHERE feed = 'iv' AND is_valid
