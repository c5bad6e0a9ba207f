-- Every result with its site's index.
-- uses: scored_results
SELECT site_code, obs_date, dense_rank() OVER (ORDER BY site_code) - 1 AS site_index,
       actual_discharge, predicted_discharge, residual
FROM scored_results
