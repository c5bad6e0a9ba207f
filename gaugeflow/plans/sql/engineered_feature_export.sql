-- The complete feature rows of all model rows.
-- uses: unsplit_rows AS feature_rows, complete_features
SELECT * EXCLUDE (split) FROM complete_features
