-- The outcome and the entry counts of each response.
-- uses: response_series, response_entries
SELECT response_id, feed, site_code,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
            WHEN valid > 0 THEN 'ok' ELSE 'empty' END AS outcome,
       coalesce(series, 0) AS series_count,
       coalesce(valid, 0) AS valid_entries,
       coalesce(no_data, 0) AS no_data_entries,
       coalesce(entries - valid - no_data, 0) AS unparsable_entries
FROM feed_responses
LEFT JOIN (SELECT response_id, count(*) AS series FROM response_series GROUP BY ALL)
     USING (response_id)
LEFT JOIN (SELECT response_id, count(*) AS entries, count(*) FILTER (is_valid) AS valid,
                  count(*) FILTER (is_no_data) AS no_data
           FROM response_entries GROUP BY ALL) USING (response_id)
