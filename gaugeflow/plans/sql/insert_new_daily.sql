-- The daily store after loading the offers.
-- uses: new_days
SELECT 'stored' AS origin, id AS source_id, * EXCLUDE (id) FROM water_daily
UNION ALL
SELECT 'inserted', offer_id, * EXCLUDE (offer_id) FROM new_days
