-- The added days once all responses have arrived.
-- uses: offered_days
FROM offered_days ANTI JOIN water_daily USING (site_code, obs_date)
QUALIFY row_number() OVER (PARTITION BY site_code, obs_date ORDER BY response_id) = 1
