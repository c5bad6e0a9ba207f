-- The sites of the ordered states with the days of their yearly replies.
-- uses: collected_listings AS state_listings, collected_responses AS feed_responses
-- uses: site_discovery, offered_days
SELECT site_code, site_name, latitude, longitude, state_code, obs_date,
       discharge, gage_height, stream_elevation, temperature, dissolved_oxygen
FROM site_discovery
LEFT JOIN (FROM offered_days
           QUALIFY row_number() OVER (PARTITION BY site_code, obs_date ORDER BY response_id) = 1)
     USING (site_code)
