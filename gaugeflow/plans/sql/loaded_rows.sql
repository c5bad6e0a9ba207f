-- The model rows together with the new days that are fit for modelling, as one series per site.
-- uses: model_rows, new_days
SELECT *, false AS is_train, 0 AS series_no, 0 AS centroid_no
FROM (SELECT *, false AS is_new FROM model_rows
      UNION ALL
      SELECT * EXCLUDE (offer_id), true FROM new_days WHERE discharge >= 0 AND gage_height >= 0)
