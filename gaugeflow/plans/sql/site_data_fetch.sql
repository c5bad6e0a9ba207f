-- What each ordered request gave, per parameter.
-- uses: ordered_responses AS feed_responses, response_outcomes
SELECT feed, site_code, start_date, end_date, parameter_list, outcome, parameter_code,
       parameter_name, coalesce(readings, 0) AS readings, first_date, last_date, min_reading,
       max_reading
FROM feed_responses
JOIN (SELECT response_id, outcome FROM response_outcomes) USING (response_id)
LEFT JOIN (SELECT response_id, parameter_code,
                  first(parameter_name ORDER BY series_pos) AS parameter_name
           FROM response_series WHERE parameter_code IS NOT NULL GROUP BY ALL) USING (response_id)
LEFT JOIN (SELECT response_id, parameter_code, count(*) AS readings, min(obs_date) AS first_date,
                  max(obs_date) AS last_date, min(reading) AS min_reading,
                  max(reading) AS max_reading
           FROM response_entries WHERE is_valid GROUP BY ALL) USING (response_id, parameter_code)
