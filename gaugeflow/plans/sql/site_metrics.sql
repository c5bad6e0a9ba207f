-- Each site's MAE and R².
-- uses: site_accuracy
SELECT site_code, samples, mae, r2 FROM site_accuracy
