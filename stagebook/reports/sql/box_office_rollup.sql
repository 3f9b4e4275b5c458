WITH seats AS (
    SELECT city_hall AS city, id_theater_hall, year(dat)::INTEGER AS year, price_ticket,
           (dat, id_show, id_theater_company, id_theater_hall, seat.hall_capacity) AS performance
    FROM ticket_show seat
    LEFT JOIN theater_hall room ON room.id_theater = id_theater_hall AND room.hall_capacity = seat.hall_capacity
), levels AS (
    SELECT 'hall_year' AS level, * FROM seats
    UNION ALL SELECT 'hall', * REPLACE (NULL AS year) FROM seats
    UNION ALL SELECT 'city', * REPLACE (NULL AS id_theater_hall, NULL AS year) FROM seats
    UNION ALL SELECT 'network', * REPLACE (NULL AS city, NULL AS id_theater_hall, NULL AS year) FROM seats
)
SELECT level, city, id_theater_hall, year,
       count(*) AS seats, sum(price_ticket) AS takings, count(DISTINCT performance) AS performances
FROM levels GROUP BY ALL
