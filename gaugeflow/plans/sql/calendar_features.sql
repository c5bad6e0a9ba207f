-- The calendar features of the model rows.
-- uses: whole_series_rows AS feature_rows, derived_features
SELECT site_code, obs_date, year, month, day_of_year, day_of_week, week_of_year, season,
       day_of_year_sine, day_of_year_cosine, month_sine, month_cosine
FROM derived_features
