-- The share of model rows with a latitude.
-- uses: model_frame
SELECT count(*) AS model_rows, count(latitude) AS located_rows,
       100 * count(latitude) / nullif(count(*), 0) AS located_pct
FROM model_frame
