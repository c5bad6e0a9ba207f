-- The model rows split by year.
-- uses: model_rows
SELECT site_code, obs_date, discharge, gage_height,
       CASE year(obs_date) WHEN 2024 THEN 'test' WHEN 2023 THEN 'validation'
            ELSE 'train' END AS split
FROM model_rows WHERE year(obs_date) <= 2024
