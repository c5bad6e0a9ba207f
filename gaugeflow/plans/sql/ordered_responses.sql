-- The distinct requests of the orders for sites, with their replies.
-- uses: first_replies
SELECT row_number() OVER (ORDER BY q.feed, site_code, q.start_date, q.end_date, q.parameter_list)
           AS response_id,
       q.*, string_split(q.parameter_list, ',') AS parameter_codes, http_status, body
FROM (SELECT DISTINCT feed, subject AS site_code, start_date, end_date, parameter_list
      FROM fetch_orders
      JOIN (VALUES ('standard', 'iv', '00060,00065,63160,00010,00300'),
                   ('complete', 'iv', '00060,00065,63160'),
                   ('complete', 'dv', '80154,80155'),
                   ('parameters', 'iv', NULL)) kinds(kind, feed, parameter_list) USING (kind)) q
LEFT JOIN first_replies r
       ON (q.feed, site_code, q.start_date, q.end_date) = (r.feed, subject, r.start_date, r.end_date)
      AND q.parameter_list IS NOT DISTINCT FROM r.parameter_list
