-- The standardised inputs and target of each complete row, not limited.
-- uses: input_vectors, scaler_fit
SELECT site_code, obs_date, split,
       list_transform(list_zip(inputs, means, scales), lambda x: (x[1] - x[2]) / x[3]) AS cells,
       (discharge - (SELECT train_mean FROM scaler_fit WHERE input_pos IS NULL))
         / (SELECT train_scale FROM scaler_fit WHERE input_pos IS NULL) AS scaled_discharge
FROM (SELECT *,
             (SELECT list(train_mean ORDER BY input_pos)[:58] FROM scaler_fit) AS means,
             (SELECT list(train_scale ORDER BY input_pos)[:58] FROM scaler_fit) AS scales
      FROM input_vectors)
