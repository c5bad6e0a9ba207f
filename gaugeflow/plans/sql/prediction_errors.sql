-- The errors and the flow class of every result.
SELECT *, predicted_discharge - actual_discharge AS error, abs(error) AS abs_error,
       100 * error / (actual_discharge + 1) AS pct_error, -error AS residual,
       CASE WHEN actual_discharge <= 0 THEN NULL
            WHEN actual_discharge <= 100 THEN '0-100'
            WHEN actual_discharge <= 500 THEN '100-500'
            WHEN actual_discharge <= 1000 THEN '500-1K'
            WHEN actual_discharge <= 5000 THEN '1K-5K' ELSE '>5K' END AS magnitude_bin
FROM flow_estimates
