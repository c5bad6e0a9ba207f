-- The valid live readings, each once.
-- uses: live_readings
SELECT DISTINCT reading_id, site_code, obs_date, parameter_code, reading
FROM live_readings WHERE is_valid
