-- The earliest recorded reply to each request.
SELECT * FROM service_replies
QUALIFY row_number() OVER (PARTITION BY feed, subject, start_date, end_date, parameter_list
                           ORDER BY reply_id) = 1
