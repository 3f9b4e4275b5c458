SELECT id_theater, last_day(dat) + 1 AS dat, 'box_office' AS kind, sum(price_ticket) AS amount
FROM ticket_show JOIN theater_company ON id_theater = id_theater_hall GROUP BY ALL
