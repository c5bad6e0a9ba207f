-- One request per discovered site and year from 2016 to 2024.
-- uses: site_discovery
SELECT state_code, site_code, year::INT AS year,
       make_date(year, 1, 1) AS start_date, make_date(year, 12, 31) AS end_date
FROM (SELECT *, unnest(range(2016, 2025)) AS year FROM site_discovery)
