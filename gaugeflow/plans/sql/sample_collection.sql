-- What the stores hold for Wisconsin's first three sites on 14 and 15 July 2025.
-- uses: offered_days
WITH mentions AS (
  SELECT series ->> '$.sourceInfo.siteCode[0].value' AS site_code,
         series ->> '$.sourceInfo.siteName' AS listed_name, listing_id, place
  FROM (SELECT listing_id, unnest(all_series) AS series, generate_subscripts(all_series, 1) AS place
        FROM (SELECT *, CASE WHEN json_valid(body)
                             THEN json_extract(body, '$.value.timeSeries[*]') END AS all_series
              FROM state_listings WHERE http_status = 200 AND state_code = 'WI'))
), first_sites AS (
  FROM mentions WHERE site_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY listing_id, place) = 1
  ORDER BY listing_id, place LIMIT 3
), chosen AS (
  SELECT f.site_code, CASE WHEN s.site_code IS NULL THEN listed_name ELSE site_name END AS site_name
  FROM first_sites f LEFT JOIN site_locations s ON f.site_code = s.site_code
), store AS (
  SELECT * EXCLUDE (id), false AS is_new FROM water_daily
  UNION ALL BY NAME
  (SELECT o.* EXCLUDE (response_id), true AS is_new
   FROM offered_days o JOIN feed_responses r USING (response_id)
   ANTI JOIN water_daily w ON w.site_code = o.site_code AND w.obs_date = o.obs_date
   WHERE r.start_date = DATE '2025-07-14' AND r.end_date = DATE '2025-07-15'
   QUALIFY row_number() OVER (PARTITION BY o.site_code, o.obs_date ORDER BY response_id) = 1)
)
SELECT site_code, site_name, obs_date,
       discharge, gage_height, stream_elevation, temperature, dissolved_oxygen, is_new
FROM store JOIN chosen USING (site_code)
WHERE obs_date BETWEEN DATE '2025-07-14' AND DATE '2025-07-15'
