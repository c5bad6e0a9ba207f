-- Every delivered row of the live feed, typed.
SELECT *,
       CASE WHEN regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(TRY_CAST(value_text AS DOUBLE))
            THEN TRY_CAST(value_text AS DOUBLE) END AS reading,
       CASE WHEN regexp_matches(date_time, '^\d{4}-\d\d-\d\d') AND date_time NOT LIKE '0000%'
            THEN TRY_CAST(left(date_time, 10) AS DATE) END AS obs_date,
       coalesce(reading = -999999, false) AS is_no_data,
       reading IS NOT NULL AND NOT is_no_data AND obs_date IS NOT NULL AS is_valid
FROM gauge_readings
