-- The offered values that the first stored row of their day lacks or contradicts.
-- uses: sound_offers, stored_values
SELECT offer_id, id, site_code, obs_date, measure, nullif(reading, -999) AS stored_value,
       offered_value
FROM sound_offers UNPIVOT (offered_value FOR measure IN (
  discharge, gage_height, stream_elevation, temperature, dissolved_oxygen))
JOIN (FROM stored_values QUALIFY id = min(id) OVER (PARTITION BY site_code, obs_date))
     USING (site_code, obs_date, measure)
WHERE offered_value <> -999 AND offered_value IS DISTINCT FROM reading
