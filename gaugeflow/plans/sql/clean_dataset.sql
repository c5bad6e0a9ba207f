-- The first row of each site-day, without sentinels and impossible values.
SELECT id, site_code, obs_date,
       CASE WHEN discharge >= 0 THEN discharge END AS discharge,
       CASE WHEN gage_height >= 0 THEN gage_height END AS gage_height,
       nullif(stream_elevation, -999) AS stream_elevation,
       CASE WHEN temperature BETWEEN -50 AND 50 THEN temperature END AS temperature,
       CASE WHEN dissolved_oxygen BETWEEN 0 AND 50 THEN dissolved_oxygen END AS dissolved_oxygen
FROM water_daily
QUALIFY row_number() OVER (PARTITION BY site_code, obs_date ORDER BY id) = 1
