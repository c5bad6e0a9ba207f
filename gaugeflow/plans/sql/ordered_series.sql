-- The clean rows, numbered overall and within their site.
-- uses: clean_dataset
SELECT row_number() OVER (ORDER BY site_code, obs_date) AS row_no,
       row_number() OVER (PARTITION BY site_code ORDER BY obs_date) AS site_row_no, * EXCLUDE (id)
FROM clean_dataset
