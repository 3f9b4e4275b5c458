SELECT id_theater, last_day(dat) + 1 AS dat, count(*) AS seats, sum(price_ticket) AS amount
FROM ticket_show seat JOIN theater_company ON id_theater = id_theater_hall
WHERE last_day(seat.dat) < (SELECT max(dat) FROM ticket_show)
GROUP BY ALL
