-- Offered and inserted records per site-year, site and state.
-- uses: site_discovery, backfill_offers
SELECT 'site_year' AS grain, state_code, site_code, year, count(*) AS offered,
       count(*) FILTER (is_inserted) AS inserted, count(DISTINCT site_code) AS sites_with_data
FROM backfill_offers GROUP BY ALL
UNION ALL
SELECT 'site', s.state_code, s.site_code, NULL, count(o.obs_date),
       count(*) FILTER (is_inserted), count(DISTINCT o.site_code)
FROM site_discovery s LEFT JOIN backfill_offers o ON s.site_code = o.site_code GROUP BY ALL
UNION ALL
SELECT 'state', s.state_code, NULL, NULL, count(o.obs_date),
       count(*) FILTER (is_inserted), count(DISTINCT o.site_code)
FROM site_discovery s LEFT JOIN backfill_offers o ON s.site_code = o.site_code GROUP BY ALL
