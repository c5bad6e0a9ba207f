-- Each site's accuracy and latest day.
-- uses: scored_results
SELECT site_code, count(*) AS samples, max(obs_date) AS last_date, avg(abs_error) AS mae,
       sqrt(avg(error * error)) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual_discharge) = max(actual_discharge) THEN bool_and(error = 0)::INT::DOUBLE
            ELSE 1 - sum(error * error) / (count(*) * var_pop(actual_discharge)) END AS r2
FROM scored_results GROUP BY site_code
