-- The live daily records once the whole feed has arrived.
-- uses: daily_standardize
FROM daily_standardize
