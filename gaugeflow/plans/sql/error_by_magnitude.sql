-- The errors in each flow class.
-- uses: scored_results
SELECT bin_no, magnitude_bin, count(error) AS samples, avg(abs_error) AS mae,
       stddev_samp(abs_error) AS abs_error_std, avg(pct_error) AS mean_pct_error
FROM (VALUES (1, '0-100'), (2, '100-500'), (3, '500-1K'), (4, '1K-5K'), (5, '>5K'))
     AS bins (bin_no, magnitude_bin)
LEFT JOIN scored_results USING (magnitude_bin)
GROUP BY ALL
