-- Mean and scale of each input and of the target over the train rows. The final model lists the
-- inputs in the order of the feature table.
-- uses: training_table
SELECT feature_name,
       (SELECT list_position(feature_names, feature_name) - 1
        FROM model_bundles WHERE model_name = 'regularized') AS input_pos,
       avg(cell) AS train_mean,
       CASE WHEN min(cell) = max(cell) THEN 1 ELSE stddev_pop(cell) END AS train_scale
FROM (SELECT COLUMNS(* EXCLUDE (site_code, obs_date, split, temperature, dissolved_oxygen,
                                latitude, longitude, state_code))::DOUBLE
      FROM training_table WHERE split = 'train')
UNPIVOT (cell FOR feature_name IN (COLUMNS(*)))
GROUP BY feature_name
