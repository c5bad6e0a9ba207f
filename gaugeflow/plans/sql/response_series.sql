-- One row per series of the usable responses.
SELECT *, series ->> '$.variable.variableCode[0].value' AS parameter_code,
       series ->> '$.variable.variableDescription' AS parameter_name
FROM (SELECT * EXCLUDE (body, all_series), unnest(all_series) AS series,
             (generate_subscripts(all_series, 1) - 1)::INT AS series_pos
      FROM (SELECT *, CASE WHEN json_valid(body)
                           THEN json_extract(body, '$.value.timeSeries[*]') END AS all_series
            FROM feed_responses WHERE http_status = 200))
