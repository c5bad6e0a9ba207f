-- The last valid live reading of each measure per site and day.
-- uses: drop_no_data
SELECT site_code, obs_date,
       coalesce(last(reading ORDER BY reading_id)
                FILTER (parameter_code = '00060'), -999) AS discharge,
       coalesce(last(reading ORDER BY reading_id)
                FILTER (parameter_code = '00065'), -999) AS gage_height,
       coalesce(last(reading ORDER BY reading_id)
                FILTER (parameter_code = '63160'), -999) AS stream_elevation,
       coalesce(last(reading ORDER BY reading_id)
                FILTER (parameter_code = '00010'), -999) AS temperature,
       coalesce(last(reading ORDER BY reading_id)
                FILTER (parameter_code = '00300'), -999) AS dissolved_oxygen
FROM drop_no_data
WHERE parameter_code IN ('00060', '00065', '63160', '00010', '00300')
GROUP BY site_code, obs_date
