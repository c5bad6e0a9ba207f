-- Each measure's 25 farthest values beyond three deviations.
-- uses: stored_values
SELECT measure,
       row_number() OVER (PARTITION BY measure
                          ORDER BY distance DESC, site_code, obs_date, id)::INT AS rank_no,
       id, site_code, obs_date, reading, round(distance / deviation, 2) AS std_devs_from_mean
FROM (SELECT *, abs(reading - avg(reading) OVER (PARTITION BY measure)) AS distance,
             stddev_samp(reading) OVER (PARTITION BY measure) AS deviation
      FROM stored_values WHERE reading <> -999)
WHERE deviation > 0 AND distance > 3 * deviation
QUALIFY rank_no <= 25
