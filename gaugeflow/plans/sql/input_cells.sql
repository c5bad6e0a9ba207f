-- One row per input of each row of the balanced splits, before dropping and filling.
-- uses: balanced_rows AS feature_rows, derived_features
FROM (SELECT site_code, obs_date, split, gage_height_lag_7 IS NOT NULL AS kept,
             COLUMNS(* EXCLUDE (site_code, obs_date, split, discharge, temperature,
                                dissolved_oxygen))::DOUBLE
      FROM derived_features)
UNPIVOT INCLUDE NULLS (
  cell FOR feature_name IN (COLUMNS(* EXCLUDE (site_code, obs_date, split, kept))))
