SELECT DISTINCT seq, id_show, id_theater_company, 'unknown_show' AS rule, -20002 AS error_code
FROM booking_feed request
WHERE NOT EXISTS (FROM shows WHERE shows.id_show = request.id_show AND id_theater = id_theater_company)
