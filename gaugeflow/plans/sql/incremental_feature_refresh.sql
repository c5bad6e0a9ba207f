-- The features of the new days and of the 30 rows after each.
-- uses: loaded_rows AS feature_rows, derived_features
SELECT site_code, obs_date, CASE WHEN is_new THEN 'inserted' ELSE 'updated' END AS change,
       COLUMNS('^gage_height_(lag|rolling|delta|trend)_')
FROM derived_features
QUALIFY bool_or(is_new) OVER (PARTITION BY site_code ORDER BY obs_date ROWS 30 PRECEDING)
