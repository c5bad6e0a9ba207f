-- Each site's accuracy once all results have arrived.
-- uses: site_accuracy
FROM site_accuracy
