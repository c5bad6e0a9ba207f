-- The daily mean series and its accuracy.
-- uses: scored_results
WITH days AS (
  SELECT obs_date, count(*) AS sites, avg(actual_discharge) AS mean_actual,
         avg(predicted_discharge) AS mean_predicted, mean_predicted - mean_actual AS miss
  FROM scored_results GROUP BY obs_date
), series AS (
  SELECT avg(abs(miss)) AS mae,
         CASE WHEN count(*) < 2 THEN NULL
              WHEN min(mean_actual) = max(mean_actual) THEN bool_and(miss = 0)::INT::DOUBLE
              ELSE 1 - sum(miss * miss) / (count(*) * var_pop(mean_actual)) END AS r2
  FROM days
)
SELECT * EXCLUDE (miss), (SELECT mae FROM series) AS series_mae,
       (SELECT r2 FROM series) AS series_r2
FROM days
