-- The states ranked by their clean records.
-- uses: clean_dataset
SELECT row_number() OVER (ORDER BY count(*) DESC, state_code NULLS LAST)::INT AS rank_no,
       state_code, count(*) AS records, count(DISTINCT site_code) AS sites,
       count(discharge + gage_height) AS model_records,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM clean_dataset JOIN site_locations USING (site_code)
GROUP BY state_code
