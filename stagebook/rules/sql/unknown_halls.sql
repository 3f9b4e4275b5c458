SELECT DISTINCT seq, id_theater_hall, 'unknown_hall' AS rule, -20003 AS error_code
FROM booking_feed ANTI JOIN theater_hall ON id_theater = id_theater_hall
