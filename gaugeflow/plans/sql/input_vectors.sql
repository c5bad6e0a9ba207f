-- The 58 inputs of each complete row, as one list.
-- uses: training_table
SELECT site_code, obs_date, split, discharge,
       [*COLUMNS(* EXCLUDE (site_code, obs_date, split, discharge, temperature, dissolved_oxygen,
                            latitude, longitude, state_code))]::DOUBLE[] AS inputs
FROM training_table
