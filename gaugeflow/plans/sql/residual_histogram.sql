-- The residuals in 100 bins of equal width.
-- uses: scored_results
WITH span AS (
  SELECT CASE WHEN min(residual) = max(residual) THEN 0.5 ELSE 0 END AS margin,
         min(residual) - margin AS low, max(residual) + margin AS high
  FROM scored_results HAVING count(*) > 0
), bins AS (
  SELECT bin_no::INT AS bin_no, low + bin_no * (high - low) / 100 AS bin_start,
         lead(bin_start, 1, high) OVER (ORDER BY bin_no) AS bin_end
  FROM (SELECT *, unnest(range(100)) AS bin_no FROM span)
)
SELECT bin_no, bin_start, bin_end, count(residual) AS samples
FROM bins LEFT JOIN scored_results ON residual >= bin_start AND (residual < bin_end OR bin_no = 99)
GROUP BY ALL
