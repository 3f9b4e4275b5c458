WITH sold AS (
    SELECT p.*, count(seat.id_ticket) AS seats_sold, coalesce(sum(seat.price_ticket), 0) AS takings
    FROM representation p
    LEFT JOIN ticket_show seat USING (dat, id_show, id_theater_company, id_theater_hall, hall_capacity)
    GROUP BY ALL
), findings AS (
    SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity,
           CASE WHEN seats_sold = 0 THEN 'unsold' WHEN seats_sold > hall_capacity THEN 'oversold' END AS finding,
           seats_sold, takings
    FROM sold
    UNION ALL
    SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity, 'unscheduled', count(*), sum(price_ticket)
    FROM ticket_show ANTI JOIN representation USING (dat, id_show, id_theater_company, id_theater_hall, hall_capacity)
    GROUP BY ALL
)
SELECT * FROM findings WHERE finding IS NOT NULL
