-- Range and spread of the scaled train matrix.
-- uses: standardized_rows
SELECT count(*) AS cells, min(cell) AS min_before, max(cell) AS max_before,
       min(clipped) AS min_after, max(clipped) AS max_after,
       avg(clipped) AS clipped_mean, stddev_pop(clipped) AS clipped_std,
       avg(scaled_discharge) AS target_mean, stddev_pop(scaled_discharge) AS target_std
FROM (SELECT *, greatest(least(cell, 5), -5) AS clipped
      FROM (SELECT unnest(cells) AS cell, scaled_discharge
            FROM standardized_rows WHERE split = 'train'))
