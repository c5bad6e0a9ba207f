-- Bias and accuracy per state and season.
-- uses: scored_results
SELECT state_code, [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0][month(obs_date)] AS season,
       count(*) AS samples, count(DISTINCT site_code) AS sites, avg(error) AS mean_error,
       avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual_discharge) = max(actual_discharge) THEN bool_and(error = 0)::INT::DOUBLE
            ELSE 1 - sum(error * error) / (count(*) * var_pop(actual_discharge)) END AS r2
FROM scored_results LEFT JOIN site_locations USING (site_code)
GROUP BY 1, 2
