WITH schedule AS (SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity FROM representation)
SELECT *, 'hall_taken' AS rule, -20001 AS error_code
FROM schedule QUALIFY count(*) OVER (PARTITION BY dat, id_theater_hall) > 1
UNION ALL
SELECT *, 'show_taken', -20002 FROM schedule QUALIFY count(*) OVER (PARTITION BY dat, id_show, id_theater_company) > 1
UNION ALL
SELECT *, 'unknown_show', -20002
FROM schedule ANTI JOIN shows ON shows.id_show = schedule.id_show AND id_theater = id_theater_company
UNION ALL
SELECT *, 'unknown_hall', -20003 FROM schedule ANTI JOIN theater_hall ON id_theater = id_theater_hall
