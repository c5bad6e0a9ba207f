-- The days that a backfill adds.
-- uses: backfill_offers
SELECT site_code, obs_date, discharge, gage_height, stream_elevation, temperature, dissolved_oxygen
FROM backfill_offers WHERE is_inserted
