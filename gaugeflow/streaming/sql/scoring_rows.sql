-- The model rows as one series per site, trained on the balanced train rows.
-- uses: staged_rows
FROM staged_rows WHERE discharge IS NOT NULL
