-- Accuracy overall and per month.
-- uses: scored_results
SELECT coalesce(month, 'all') AS period, count(*) AS samples, avg(error * error) AS mse,
       avg(abs_error) AS mae, sqrt(mse) AS rmse,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual_discharge) = max(actual_discharge) THEN bool_and(error = 0)::INT::DOUBLE
            ELSE 1 - sum(error * error) / (count(*) * var_pop(actual_discharge)) END AS r2
FROM (SELECT *, strftime(obs_date, '%Y-%m') AS month FROM scored_results)
GROUP BY ROLLUP (month)
