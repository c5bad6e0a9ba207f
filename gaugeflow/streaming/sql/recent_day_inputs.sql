-- The model inputs of the days after the test year, once all daily records have arrived.
-- uses: scoring_rows AS feature_rows, complete_features
FROM complete_features WHERE year > 2024
