-- The raw store as a whole, by state and by measure.
-- uses: stored_values
SELECT 'overview' AS section, 'all' AS subject, count(*) AS records,
       count(DISTINCT site_code) AS sites, min(obs_date) AS first_date, max(obs_date) AS last_date,
       (year(last_date) - year(first_date))::INT AS year_range,
       records / nullif(sites, 0) AS records_per_site
FROM water_daily
UNION ALL BY NAME
SELECT 'state' AS section, state_code AS subject, count(*) AS records,
       count(DISTINCT site_code) AS sites, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM water_daily JOIN site_locations USING (site_code) GROUP BY state_code
UNION ALL BY NAME
SELECT 'measure' AS section, measure AS subject, count(nullif(reading, -999)) AS records,
       floor((10000 * records + count(*) / 2) / nullif(count(*), 0)) / 100 AS available_pct
FROM stored_values GROUP BY measure
