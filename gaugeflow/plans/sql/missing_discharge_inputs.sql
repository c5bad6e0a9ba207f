-- The model inputs of the days that have a gage height but no discharge.
-- uses: staged_rows AS feature_rows, complete_features
SELECT *, site_code IN (SELECT site_code FROM feature_rows WHERE is_train) AS site_in_training
FROM complete_features WHERE discharge IS NULL
