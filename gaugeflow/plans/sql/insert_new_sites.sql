-- The site store after offering it the discovered sites.
-- uses: site_discovery
SELECT *, false AS is_new FROM site_locations
UNION ALL
SELECT site_code, site_name, latitude, longitude, state_code, true
FROM site_discovery ANTI JOIN site_locations USING (site_code)
