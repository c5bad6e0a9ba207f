-- The attempts and the status of each site-year request.
-- uses: site_years
SELECT state_code, site_code, year, start_date, end_date, count(response_id) AS attempts,
       CASE WHEN attempts = 0 THEN 'pending'
            WHEN bool_or(http_status = 200 AND json_valid(body)) THEN 'done'
            ELSE 'failed' END AS status
FROM site_years
LEFT JOIN (FROM feed_responses WHERE feed = 'iv') USING (site_code, start_date, end_date)
GROUP BY state_code, site_code, year, start_date, end_date
