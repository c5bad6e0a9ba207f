-- The results of the six sites that have the most.
-- uses: scored_results, site_accuracy
SELECT site_rank, site_code, obs_date, actual_discharge, predicted_discharge,
       mae AS site_mae, r2 AS site_r2
FROM (SELECT *, row_number() OVER (ORDER BY samples DESC, site_code)::INT AS site_rank
      FROM site_accuracy)
JOIN scored_results USING (site_code)
WHERE site_rank <= 6
