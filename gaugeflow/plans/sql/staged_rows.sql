-- All clean days with a gage height as one series per site, trained on the balanced train rows.
-- uses: clean_dataset, balanced_split
SELECT c.* EXCLUDE (id), split, split = 'train' AS is_train, 'train' AS series_no,
       split AS centroid_no
FROM clean_dataset c LEFT JOIN balanced_split USING (site_code, obs_date)
WHERE gage_height IS NOT NULL
