-- The offers that lack each required key.
SELECT field_name, (SELECT count(*) FROM daily_offers) AS checked_records,
       count(offer_id) AS missing_records, min(offer_id) AS first_offer_id,
       missing_records = 0 AS passed
FROM (SELECT unnest(['site_code', 'date', 'discharge', 'gage_height', 'stream_elevation',
                     'temperature', 'dissolved_oxygen']) AS field_name)
LEFT JOIN (SELECT offer_id,
                  CASE WHEN json_valid(record_json) THEN json_keys(record_json) ELSE [] END AS keys
           FROM daily_offers) ON NOT list_contains(keys, field_name)
GROUP BY field_name
