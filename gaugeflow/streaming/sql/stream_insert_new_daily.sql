-- The added days once all offers have arrived.
-- uses: new_days
FROM new_days
