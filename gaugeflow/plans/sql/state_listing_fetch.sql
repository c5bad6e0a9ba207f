-- Each ordered listing with its reply, its outcome and the sites that it names.
-- uses: first_replies
SELECT state_code, start_date, end_date, http_status, body,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed'
            WHEN sites = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       sites
FROM (SELECT subject AS state_code, *,
             coalesce(list_unique(json_extract_string(
                 CASE WHEN http_status = 200 AND json_valid(body) THEN body END,
                 '$.value.timeSeries[*].sourceInfo.siteCode[0].value')), 0)::BIGINT AS sites
      FROM (SELECT DISTINCT subject, start_date, end_date FROM fetch_orders WHERE kind = 'listing')
      LEFT JOIN (FROM first_replies WHERE feed = 'sites' AND parameter_list IS NULL)
           USING (subject, start_date, end_date))
