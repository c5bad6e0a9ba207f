-- The daily records that each instantaneous response offers.
-- uses: instant_values_scan
SELECT site_code, obs_date,
       coalesce(last(reading ORDER BY series_pos, value_pos)
                FILTER (parameter_code = '00060'), -999) AS discharge,
       coalesce(last(reading ORDER BY series_pos, value_pos)
                FILTER (parameter_code = '00065'), -999) AS gage_height,
       coalesce(last(reading ORDER BY series_pos, value_pos)
                FILTER (parameter_code = '63160'), -999) AS stream_elevation,
       coalesce(last(reading ORDER BY series_pos, value_pos)
                FILTER (parameter_code = '00010'), -999) AS temperature,
       coalesce(last(reading ORDER BY series_pos, value_pos)
                FILTER (parameter_code = '00300'), -999) AS dissolved_oxygen,
       response_id
FROM instant_values_scan
WHERE parameter_code IN ('00060', '00065', '63160', '00010', '00300')
GROUP BY response_id, site_code, obs_date
