-- The valid readings of the daily feed.
-- uses: response_entries
SELECT response_id, series_pos, value_pos, site_code, obs_date, parameter_code, parameter_name,
       reading
FROM response_entries WHERE feed = 'dv' AND is_valid
