-- One row per stored row and measure, nulls included.
FROM water_daily UNPIVOT INCLUDE NULLS (
  reading FOR measure IN (discharge, gage_height, stream_elevation, temperature, dissolved_oxygen))
