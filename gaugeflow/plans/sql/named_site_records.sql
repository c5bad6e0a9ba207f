-- The stored rows of Wisconsin's sites in 2024, with their names.
SELECT id, site_code, site_name, obs_date,
       discharge, gage_height, stream_elevation, temperature, dissolved_oxygen
FROM water_daily JOIN site_locations USING (site_code)
WHERE state_code = 'WI' AND year(obs_date) = 2024
