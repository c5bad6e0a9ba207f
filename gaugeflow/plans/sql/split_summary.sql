-- Size and discharge of each split under both schemes.
-- uses: model_rows, chronological_split, balanced_split
SELECT scheme, split, count(discharge) AS records,
       100 * records / (SELECT nullif(count(*), 0) FROM model_rows) AS share_pct,
       avg(discharge) AS discharge_mean, stddev_samp(discharge) AS discharge_std
FROM (SELECT scheme, unnest(['train', 'validation', 'test']) AS split
      FROM (SELECT unnest(['chronological', 'balanced']) AS scheme))
LEFT JOIN (SELECT 'chronological' AS scheme, split, discharge FROM chronological_split
           UNION ALL
           SELECT 'balanced', split, discharge
           FROM balanced_split JOIN model_rows USING (site_code, obs_date)) USING (scheme, split)
GROUP BY scheme, split
