-- The clean days with both discharge and gage height.
-- uses: clean_dataset
SELECT * EXCLUDE (id) FROM clean_dataset WHERE discharge + gage_height IS NOT NULL
