-- The clean values of each measure per state and year.
-- uses: clean_dataset
SELECT state_code, year(obs_date)::INT AS year, measure, count(*) AS records,
       count(reading) AS available,
       count(DISTINCT site_code) FILTER (reading IS NOT NULL) AS reporting_sites,
       floor((10000 * available + records / 2) / nullif(records, 0)) / 100 AS available_pct
FROM clean_dataset UNPIVOT INCLUDE NULLS (
  reading FOR measure IN (discharge, gage_height, stream_elevation, temperature, dissolved_oxygen))
LEFT JOIN site_locations USING (site_code)
GROUP BY 1, 2, 3
