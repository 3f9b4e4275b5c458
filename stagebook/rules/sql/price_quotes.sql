WITH fares(status, price_ticket) AS (
    VALUES ('normal', 25.00), ('elderly', 20.00), ('student', 15.00), ('unemployed', 15.00), ('child', 10.00)
), coming AS (
    SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity,
           (dat - DATE '2022-01-01')::INTEGER AS lead_days, count(id_ticket) AS sold_before
    FROM representation LEFT JOIN ticket_show USING (dat, id_show, id_theater_company, id_theater_hall, hall_capacity)
    WHERE dat >= '2022-01-01' GROUP BY ALL
)
SELECT *,
       CASE WHEN lead_days = 0 AND 100 * sold_before < 3 * hall_capacity::BIGINT THEN 0.50
            WHEN lead_days = 0 AND 2 * sold_before < hall_capacity THEN 0.70
            WHEN lead_days <= 15 THEN 0.80
            ELSE 1.00 END AS factor,
       round(price_ticket * factor, 2) AS price_paid
FROM coming, fares WHERE sold_before < hall_capacity
