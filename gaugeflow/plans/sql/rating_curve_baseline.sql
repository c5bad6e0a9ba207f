-- The 2024 estimates of a power law that is fitted to each site's earlier days with flow.
-- uses: model_rows
SELECT site_code, obs_date, discharge AS actual_discharge,
       factor * CASE WHEN gage_height > 0 THEN gage_height ** exponent ELSE 0 END
         AS predicted_discharge
FROM model_rows
LEFT JOIN (SELECT site_code, exp(regr_intercept(ln(discharge), ln(gage_height))) AS factor,
                  regr_slope(ln(discharge), ln(gage_height)) AS exponent
           FROM model_rows WHERE year(obs_date) < 2024 AND discharge > 0 AND gage_height > 0
           GROUP BY site_code HAVING count(DISTINCT gage_height) > 1) USING (site_code)
WHERE year(obs_date) = 2024
