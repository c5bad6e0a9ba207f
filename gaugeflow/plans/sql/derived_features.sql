-- Every derived column, nulls included, for the rows of `feature_rows`: clean days with
-- `is_train`, the `series_no` that they run in, and the `centroid_no` of the rows that count
-- towards a centroid. The statement that uses this one must use a definition of `feature_rows`
-- first.
WITH train AS (
  FROM feature_rows WHERE is_train
), climate AS (
  SELECT site_code, dayofyear(obs_date) AS day,
         avg(gage_height) AS gage_h_climate_mean, stddev_samp(gage_height) AS gage_h_climate_std,
         min(gage_height) AS gage_h_climate_min, max(gage_height) AS gage_h_climate_max,
         quantile_cont(gage_height, 0.25) AS gage_h_climate_quant_25,
         quantile_cont(gage_height, 0.75) AS gage_h_climate_quant_75
  FROM train GROUP BY ALL
), months AS (
  SELECT site_code, month(obs_date), avg(gage_height) AS height FROM train GROUP BY ALL
), profile AS (
  FROM (SELECT site_code,
               avg(gage_height) AS site_gage_height_mean,
               stddev_samp(gage_height) AS site_gage_height_std,
               min(gage_height) AS site_gage_height_min, max(gage_height) AS site_gage_height_max,
               first(stream_elevation ORDER BY obs_date) FILTER (stream_elevation IS NOT NULL)
                 AS site_elevation,
               min(latitude) AS site_latitude, min(longitude) AS site_longitude
        FROM train LEFT JOIN site_locations USING (site_code) GROUP BY ALL)
  JOIN (SELECT site_code, stddev_samp(height) AS site_gage_height_seasonality
        FROM months GROUP BY ALL) USING (site_code)
), centroids AS (
  SELECT centroid_no AS series_no, avg(site_latitude) AS north, avg(site_longitude) AS east
  FROM feature_rows JOIN profile USING (site_code) GROUP BY ALL
)
SELECT r.* EXCLUDE (is_train, series_no, centroid_no, day, place),
       year(obs_date)::INT AS year, month(obs_date)::INT AS month,
       dayofyear(obs_date)::INT AS day_of_year, (isodow(obs_date) - 1)::INT AS day_of_week,
       weekofyear(obs_date)::INT AS week_of_year,
       [0, 0, 1, 1, 1, 2, 2, 2, 3, 3, 3, 0][month(obs_date)] AS season,
       sin(2 * pi() * dayofyear(obs_date) / 365.25) AS day_of_year_sine,
       cos(2 * pi() * dayofyear(obs_date) / 365.25) AS day_of_year_cosine,
       sin(2 * pi() * month(obs_date) / 12) AS month_sine,
       cos(2 * pi() * month(obs_date) / 12) AS month_cosine,
       lag(gage_height, 1) OVER series AS gage_height_lag_1,
       lag(gage_height, 7) OVER series AS gage_height_lag_7,
       lag(gage_height, 14) OVER series AS gage_height_lag_14,
       lag(gage_height, 30) OVER series AS gage_height_lag_30,
       avg(gage_height) OVER (series ROWS 6 PRECEDING) AS gage_height_rolling_mean_7,
       stddev_samp(gage_height) OVER (series ROWS 6 PRECEDING) AS gage_height_rolling_std_7,
       min(gage_height) OVER (series ROWS 6 PRECEDING) AS gage_height_rolling_min_7,
       max(gage_height) OVER (series ROWS 6 PRECEDING) AS gage_height_rolling_max_7,
       avg(gage_height) OVER (series ROWS 13 PRECEDING) AS gage_height_rolling_mean_14,
       stddev_samp(gage_height) OVER (series ROWS 13 PRECEDING) AS gage_height_rolling_std_14,
       min(gage_height) OVER (series ROWS 13 PRECEDING) AS gage_height_rolling_min_14,
       max(gage_height) OVER (series ROWS 13 PRECEDING) AS gage_height_rolling_max_14,
       avg(gage_height) OVER (series ROWS 29 PRECEDING) AS gage_height_rolling_mean_30,
       stddev_samp(gage_height) OVER (series ROWS 29 PRECEDING) AS gage_height_rolling_std_30,
       min(gage_height) OVER (series ROWS 29 PRECEDING) AS gage_height_rolling_min_30,
       max(gage_height) OVER (series ROWS 29 PRECEDING) AS gage_height_rolling_max_30,
       gage_height - lag(gage_height, 1) OVER series AS gage_height_delta_1d,
       gage_height - lag(gage_height, 7) OVER series AS gage_height_delta_7d,
       gage_height - lag(gage_height, 14) OVER series AS gage_height_delta_14d,
       gage_height - lag(gage_height, 30) OVER series AS gage_height_delta_30d,
       CASE WHEN place > 1 THEN regr_slope(gage_height, place) OVER (series ROWS 6 PRECEDING) END
         AS gage_height_trend_7d,
       climate.* EXCLUDE (site_code, day),
       gage_height - gage_h_climate_mean AS gage_height_anomaly,
       gage_height_anomaly / (gage_h_climate_std + 1e-6) AS gage_height_z_score,
       profile.* EXCLUDE (site_code),
       sin(radians(site_latitude)) AS latitude_sine, cos(radians(site_latitude)) AS latitude_cosine,
       sin(radians(site_longitude)) AS longitude_sine,
       cos(radians(site_longitude)) AS longitude_cosine,
       sqrt((site_latitude - north) ** 2 + (site_longitude - east) ** 2) AS distance_from_centroid,
       lag(temperature) OVER series AS temperature_lag_1,
       avg(temperature) OVER (series ROWS 6 PRECEDING) AS temperature_rolling_7,
       coalesce(temperature > 0, false)::INT::DOUBLE AS temp_above_freezing,
       site_gage_height_mean AS encoded_site_code
FROM (SELECT *, dayofyear(obs_date) AS day,
             row_number() OVER (PARTITION BY site_code, series_no ORDER BY obs_date) AS place
      FROM feature_rows) r
LEFT JOIN climate USING (site_code, day)
LEFT JOIN profile USING (site_code)
LEFT JOIN centroids USING (series_no)
WINDOW series AS (PARTITION BY r.site_code, r.series_no ORDER BY obs_date)
