-- The listings of 2016 to 2024 of the ordered states, numbered by their first order.
-- uses: first_replies
SELECT listing_id, subject AS state_code, http_status, body
FROM (SELECT subject, min(order_id) AS listing_id
      FROM fetch_orders WHERE kind = 'listing' GROUP BY ALL)
JOIN first_replies USING (subject)
WHERE feed = 'sites' AND parameter_list IS NULL
  AND start_date = DATE '2016-01-01' AND end_date = DATE '2024-12-31'
