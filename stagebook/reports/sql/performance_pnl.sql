WITH sold AS (
    SELECT p.*, count(seat.id_ticket) AS seats_sold, coalesce(sum(seat.price_ticket), 0) AS takings
    FROM representation p
    LEFT JOIN ticket_show seat USING (dat, id_show, id_theater_company, id_theater_hall, hall_capacity)
    GROUP BY ALL
), roles AS (
    SELECT *, 'home' AS role, takings AS income, -abs(com_fees_per_rep) - abs(prod_costs) AS costs
    FROM sold WHERE id_theater_company = id_theater_hall
    UNION ALL
    SELECT *, 'producer', 0, abs(global_price) - abs(travel_costs_per_rep) - abs(com_fees_per_rep) - abs(prod_costs)
    FROM sold WHERE id_theater_company <> id_theater_hall
    UNION ALL
    SELECT *, 'host', takings, -abs(global_price) FROM sold WHERE id_theater_company <> id_theater_hall
)
SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity, role, income, costs, income + costs AS balance
FROM roles
