-- The first description of each parameter in the unfiltered responses of a site.
-- uses: response_series
SELECT site_code, parameter_code, parameter_name
FROM response_series
WHERE feed = 'iv' AND parameter_codes IS NULL AND parameter_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_code, parameter_code
                           ORDER BY response_id, series_pos) = 1
