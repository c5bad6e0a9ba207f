-- 2024 for testing, and the lowest 15% of digests of each earlier year for validation.
-- uses: model_rows
SELECT site_code, obs_date, year(obs_date)::INT AS year,
       CASE WHEN year = 2024 THEN 'test'
            WHEN row_number() OVER (PARTITION BY year ORDER BY
                                    md5('42:' || site_code || ':' || obs_date), site_code, obs_date)
                 <= count(*) OVER (PARTITION BY year) * 15 // 100 THEN 'validation'
            ELSE 'train' END AS split
FROM model_rows WHERE year <= 2024
