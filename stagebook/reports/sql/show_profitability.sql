WITH sold AS (
    SELECT p.*, count(seat.id_ticket) AS seats_sold, coalesce(sum(seat.price_ticket), 0) AS takings
    FROM representation p
    LEFT JOIN ticket_show seat USING (dat, id_show, id_theater_company, id_theater_hall, hall_capacity)
    GROUP BY ALL
), results AS (
    SELECT id_show, id_theater_company AS id_theater, hall_capacity, seats_sold,
           id_theater_company = id_theater_hall AS home, coalesce(abs(global_price), 0) AS price,
           if(home, takings, price - coalesce(abs(travel_costs_per_rep), 0))
               - coalesce(abs(com_fees_per_rep), 0) - coalesce(abs(prod_costs), 0) AS for_producer,
           if(home, 0, takings - price) AS for_host
    FROM sold
), totals AS (
    SELECT id_show, id_theater, count(hall_capacity) AS performances,
           coalesce(sum(hall_capacity), 0)::BIGINT AS seats_offered, coalesce(sum(seats_sold), 0)::BIGINT AS seats_sold,
           coalesce(sum(for_producer), 0) AS producer_result, coalesce(sum(for_host), 0) AS hosts_result
    FROM shows LEFT JOIN results USING (id_show, id_theater) GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY id_theater ORDER BY producer_result DESC, id_show))::INTEGER AS place
FROM totals
