-- What becomes of the offers of each load.
-- uses: sound_offers, new_days
SELECT batch_id, count(*) AS offered,
       count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'stored') AS skipped_stored,
       count(*) FILTER (fate = 'repeat') AS skipped_repeat,
       count(*) FILTER (fate = 'inserted') AS inserted
FROM (SELECT batch_id,
             CASE WHEN s.site_code IS NULL THEN 'rejected'
                  WHEN EXISTS (FROM water_daily w
                               WHERE w.site_code = s.site_code AND w.obs_date = s.obs_date)
                  THEN 'stored'
                  WHEN offer_id IN (SELECT offer_id FROM new_days) THEN 'inserted'
                  ELSE 'repeat' END AS fate
      FROM daily_offers LEFT JOIN sound_offers s USING (offer_id))
GROUP BY batch_id
