-- The earliest sound offer of each day that the store lacks.
-- uses: sound_offers
FROM sound_offers ANTI JOIN water_daily USING (site_code, obs_date)
QUALIFY row_number() OVER (PARTITION BY site_code, obs_date ORDER BY offer_id) = 1
