-- Impossible values, extremes and surplus rows before cleaning.
SELECT count(*) AS checked_rows,
       count(*) FILTER (discharge < 0) AS negative_discharge,
       count(*) FILTER (gage_height < 0) AS negative_gage,
       count(*) FILTER (temperature NOT BETWEEN -50 AND 50) AS extreme_temp,
       count(*) FILTER (dissolved_oxygen NOT BETWEEN 0 AND 50) AS extreme_do,
       min(discharge) AS min_discharge, max(discharge) AS max_discharge,
       min(gage_height) AS min_gage_height, max(gage_height) AS max_gage_height,
       (SELECT count(*) FROM (FROM water_daily
                              QUALIFY id > min(id) OVER (PARTITION BY site_code, obs_date)))
         AS duplicate_records
FROM (SELECT nullif(COLUMNS(* EXCLUDE (id, site_code, obs_date)), -999) FROM water_daily)
WHERE coalesce(discharge, gage_height) IS NOT NULL
