-- The model rows with their site's place.
-- uses: model_rows
SELECT * EXCLUDE (site_name) FROM model_rows LEFT JOIN site_locations USING (site_code)
