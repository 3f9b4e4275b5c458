SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity,
       count(id_ticket) AS seats_sold, coalesce(sum(price_ticket), 0) < abs(global_price) AS is_loss
FROM representation LEFT JOIN ticket_show USING (dat, id_show, id_theater_company, id_theater_hall, hall_capacity)
GROUP BY dat, id_show, id_theater_company, id_theater_hall, hall_capacity, global_price
