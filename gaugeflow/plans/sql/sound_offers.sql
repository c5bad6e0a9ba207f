-- The offers whose record is sound, typed.
SELECT record ->> 'site_code' AS site_code, TRY_CAST(record ->> 'date' AS DATE) AS obs_date,
       TRY_CAST(record ->> 'discharge' AS DOUBLE) AS discharge,
       TRY_CAST(record ->> 'gage_height' AS DOUBLE) AS gage_height,
       TRY_CAST(record ->> 'stream_elevation' AS DOUBLE) AS stream_elevation,
       TRY_CAST(record ->> 'temperature' AS DOUBLE) AS temperature,
       TRY_CAST(record ->> 'dissolved_oxygen' AS DOUBLE) AS dissolved_oxygen,
       offer_id
FROM (SELECT offer_id, CASE WHEN json_valid(record_json) THEN record_json END AS record
      FROM daily_offers)
WHERE json_type(record, 'site_code') = 'VARCHAR' AND site_code <> ''
  AND regexp_full_match(record ->> 'date', '\d{4}-\d\d-\d\d') AND year(obs_date) > 0
  AND json_type(record, 'discharge') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND isfinite(coalesce(discharge, 0))
  AND json_type(record, 'gage_height') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND isfinite(coalesce(gage_height, 0))
  AND json_type(record, 'stream_elevation') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND isfinite(coalesce(stream_elevation, 0))
  AND json_type(record, 'temperature') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND isfinite(coalesce(temperature, 0))
  AND json_type(record, 'dissolved_oxygen') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
  AND isfinite(coalesce(dissolved_oxygen, 0))
