-- The results on the first three dates of July 2024.
-- uses: scored_results
SELECT *, count(*) OVER () AS slice_rows, count(DISTINCT site_code) OVER () AS slice_sites
FROM (SELECT site_code, obs_date, dense_rank() OVER (ORDER BY obs_date)::INT AS date_no,
             actual_discharge, predicted_discharge
      FROM scored_results WHERE strftime(obs_date, '%Y-%m') = '2024-07')
WHERE date_no <= 3
