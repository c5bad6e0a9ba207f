-- The replies with the five measures of a calendar year from 2016 to 2024, numbered by year.
-- uses: first_replies
SELECT row_number() OVER (ORDER BY start_date, subject) AS response_id, feed, subject AS site_code,
       start_date, end_date, string_split(parameter_list, ',') AS parameter_codes, http_status, body
FROM first_replies
WHERE feed = 'iv' AND parameter_list = '00060,00065,63160,00010,00300'
  AND year(start_date) BETWEEN 2016 AND 2024
  AND start_date = make_date(year(start_date), 1, 1)
  AND end_date = make_date(year(start_date), 12, 31)
