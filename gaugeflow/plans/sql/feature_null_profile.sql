-- The 15 inputs that are null most often in each split.
-- uses: input_cells
SELECT split,
       row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, feature_name)::INT AS rank_no,
       feature_name, count(*) AS missing_rows
FROM input_cells WHERE cell IS NULL
GROUP BY split, feature_name
QUALIFY rank_no <= 15
