-- The alerts once the whole feed has arrived.
-- uses: drop_no_data, climatology_fit
SELECT reading_id, r.site_code, obs_date, reading AS gage_height,
       reading - gage_h_climate_mean AS gage_height_anomaly,
       gage_height_anomaly / (gage_h_climate_std + 1e-6) AS gage_height_z_score
FROM drop_no_data r
JOIN climatology_fit c ON r.site_code = c.site_code AND dayofyear(obs_date) = day_of_year
WHERE parameter_code = '00065' AND reading >= 0 AND abs(gage_height_z_score) > 3
