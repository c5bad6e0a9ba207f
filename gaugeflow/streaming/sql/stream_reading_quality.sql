-- The reading counts once the whole feed has arrived.
-- uses: live_readings
SELECT received_date, parameter_code, count(*) AS deliveries,
       count(DISTINCT reading_id) FILTER (is_valid) AS valid_readings,
       count(DISTINCT reading_id) FILTER (is_no_data) AS no_data_readings,
       count(DISTINCT reading_id) FILTER (NOT is_valid AND NOT is_no_data) AS unparsable_readings,
       count(DISTINCT reading_id) FILTER (is_valid AND obs_date + 2 <= received_date)
         AS late_readings
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date FROM live_readings)
GROUP BY ALL
