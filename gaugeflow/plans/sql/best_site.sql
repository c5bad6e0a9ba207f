-- The site with the highest R² over those three dates.
-- uses: first_dates_of_month
WITH slice AS (
  SELECT *, predicted_discharge - actual_discharge AS error FROM first_dates_of_month
), best AS (
  SELECT site_code, 1 - sum(error * error) / (3 * var_pop(actual_discharge)) AS site_r2,
         avg(abs(error)) AS site_mae
  FROM slice GROUP BY site_code
  HAVING count(*) = 3 AND count(DISTINCT actual_discharge) > 1
  ORDER BY site_r2 DESC, site_code LIMIT 1
)
SELECT site_code, obs_date, actual_discharge, predicted_discharge, error, site_r2, site_mae
FROM slice JOIN best USING (site_code)
