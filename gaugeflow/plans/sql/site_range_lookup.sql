-- The great river's stored rows of one water year, numbered.
SELECT row_number() OVER (ORDER BY obs_date, id) AS row_no, *
FROM water_daily
WHERE site_code = '00420017' AND obs_date BETWEEN DATE '2023-10-01' AND DATE '2024-09-30'
