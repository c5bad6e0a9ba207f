-- The rows dropped and the cells filled in each split.
-- uses: input_cells
SELECT split, count(*) // 58 AS rows_before, count(*) FILTER (NOT kept) // 58 AS rows_dropped,
       rows_before - rows_dropped AS rows_after,
       floor((10000 * rows_dropped + rows_before / 2) / nullif(rows_before, 0)) / 100
         AS dropped_pct,
       count(DISTINCT site_code) - count(DISTINCT site_code) FILTER (kept) AS sites_lost,
       count(*) FILTER (kept AND cell IS NULL) AS cells_filled
FROM input_cells GROUP BY split
