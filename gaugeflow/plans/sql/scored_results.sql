-- The results that have a prediction.
-- uses: prediction_errors
FROM prediction_errors WHERE predicted_discharge IS NOT NULL
