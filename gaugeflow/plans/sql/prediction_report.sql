-- Overall accuracy and distributions.
-- uses: scored_results
SELECT count(*) AS samples,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN min(actual_discharge) = max(actual_discharge) THEN bool_and(error = 0)::INT::DOUBLE
            ELSE 1 - sum(error * error) / (count(*) * var_pop(actual_discharge)) END AS r2,
       avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse,
       avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual,
       avg(actual_discharge) AS actual_mean, stddev_pop(actual_discharge) AS actual_std,
       min(actual_discharge) AS actual_min, max(actual_discharge) AS actual_max,
       avg(predicted_discharge) AS predicted_mean, stddev_pop(predicted_discharge) AS predicted_std,
       min(predicted_discharge) AS predicted_min, max(predicted_discharge) AS predicted_max
FROM scored_results
