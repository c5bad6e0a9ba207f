-- The calendar gaps in each site's model rows.
-- uses: model_rows
SELECT site_code, count(*) AS records, min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(*) FILTER (gap > 0) AS gaps, last_date - first_date + 1 - records AS missing_days,
       coalesce(max(gap), 0) AS longest_gap_days,
       first(obs_date + 1 ORDER BY gap DESC, obs_date) FILTER (gap > 0) AS longest_gap_start
FROM (SELECT *, lead(obs_date) OVER (PARTITION BY site_code ORDER BY obs_date) - obs_date - 1 AS gap
      FROM model_rows)
GROUP BY site_code
