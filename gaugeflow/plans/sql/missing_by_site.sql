-- The 20 sites that lack the largest share of discharge.
SELECT row_number() OVER (ORDER BY missing_discharge_pct DESC, site_code)::INT AS rank_no, *
FROM (SELECT site_code, count(*) AS records,
             records - count(nullif(discharge, -999)) AS missing_discharge,
             records - count(nullif(gage_height, -999)) AS missing_gage_height,
             records - count(nullif(temperature, -999)) AS missing_temperature,
             records - count(nullif(dissolved_oxygen, -999)) AS missing_dissolved_oxygen,
             floor((10000 * missing_discharge + records / 2) / nullif(records, 0)) / 100
               AS missing_discharge_pct
      FROM water_daily GROUP BY site_code)
WHERE records > 100
QUALIFY rank_no <= 20
