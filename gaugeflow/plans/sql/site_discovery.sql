-- The first mention of each site in the usable listings.
SELECT series ->> '$.sourceInfo.siteCode[0].value' AS site_code,
       series ->> '$.sourceInfo.siteName' AS site_name,
       (series ->> '$.sourceInfo.geoLocation.geogLocation.latitude')::DOUBLE AS latitude,
       (series ->> '$.sourceInfo.geoLocation.geogLocation.longitude')::DOUBLE AS longitude,
       state_code, listing_id, series_pos
FROM (SELECT state_code, listing_id, unnest(all_series) AS series,
             (generate_subscripts(all_series, 1) - 1)::INT AS series_pos
      FROM (SELECT *, CASE WHEN json_valid(body)
                           THEN json_extract(body, '$.value.timeSeries[*]') END AS all_series
            FROM state_listings WHERE http_status = 200))
WHERE site_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_code ORDER BY listing_id, series_pos) = 1
