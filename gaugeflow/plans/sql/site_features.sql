-- The site features of the chronological splits.
-- uses: chronological_rows AS feature_rows, derived_features
SELECT site_code, obs_date, split, COLUMNS('^site_(gage|elevation|latitude|longitude)'),
       COLUMNS('^(latitude|longitude)_'), distance_from_centroid
FROM derived_features
