-- The records that a backfill is offered, and whether it inserts each.
-- uses: site_years, offered_days
SELECT o.*, y.state_code, y.year,
       row_number() OVER (PARTITION BY o.site_code, o.obs_date ORDER BY o.response_id) = 1
       AND NOT EXISTS (FROM water_daily w
                       WHERE w.site_code = o.site_code AND w.obs_date = o.obs_date) AS is_inserted
FROM site_years y
JOIN feed_responses r USING (site_code, start_date, end_date)
JOIN offered_days o USING (response_id)
