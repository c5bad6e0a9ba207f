-- Each site's floods before and after cleaning.
SELECT site_code, count(*) AS raw_events, count(*) FILTER (kept) AS clean_events,
       max(discharge) FILTER (kept) AS peak_discharge,
       min(obs_date) FILTER (kept) AS first_date, max(obs_date) FILTER (kept) AS last_date
FROM (SELECT *, id = min(id) OVER (PARTITION BY site_code, obs_date) AS kept FROM water_daily)
WHERE discharge > 1e6
GROUP BY site_code
