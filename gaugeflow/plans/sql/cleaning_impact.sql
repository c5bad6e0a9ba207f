-- What cleaning does to the stored values of each measure.
-- uses: stored_values
SELECT measure, count(*) AS raw_rows,
       count(*) FILTER (fate = 'repeat') AS dropped_repeats,
       count(*) FILTER (fate = 'null') AS already_null,
       count(*) FILTER (fate = 'sentinel') AS sentinels,
       count(*) FILTER (fate = 'impossible') AS impossible,
       count(*) FILTER (fate = 'kept') AS kept
FROM (SELECT measure,
             CASE WHEN id > min(id) OVER (PARTITION BY site_code, obs_date) THEN 'repeat'
                  WHEN reading IS NULL THEN 'null'
                  WHEN reading = -999 THEN 'sentinel'
                  WHEN measure IN ('discharge', 'gage_height') AND reading < 0
                    OR measure = 'temperature' AND reading NOT BETWEEN -50 AND 50
                    OR measure = 'dissolved_oxygen' AND reading NOT BETWEEN 0 AND 50
                  THEN 'impossible' ELSE 'kept' END AS fate
      FROM stored_values)
GROUP BY measure
