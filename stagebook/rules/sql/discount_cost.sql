WITH paid AS (
    SELECT *, (dat - paid_on)::INTEGER AS lead_days
    FROM ticket_show JOIN (
        SELECT id_ticket, price_ticket, id_show, id_theater AS id_theater_company, min(dat) AS paid_on
        FROM payment_date GROUP BY ALL
    ) USING (id_ticket, price_ticket, id_show, id_theater_company)
), counted AS (
    SELECT *, row_number() OVER (
        PARTITION BY dat, id_show, id_theater_company, id_theater_hall, hall_capacity
        ORDER BY paid_on, id_ticket, price_ticket) - 1 AS sold_before
    FROM paid
), priced AS (
    SELECT *,
           CASE WHEN lead_days = 0 AND 100 * sold_before < 3 * hall_capacity::BIGINT THEN 0.50
                WHEN lead_days = 0 AND 2 * sold_before < hall_capacity THEN 0.70
                WHEN lead_days BETWEEN 0 AND 15 THEN 0.80
                ELSE 1.00 END AS factor,
           round(price_ticket * factor, 2) AS price_paid
    FROM counted
)
SELECT id_theater_hall, date_trunc('month', dat)::DATE AS month, count(*) AS seats, sum(price_ticket) AS list_takings,
       sum(price_paid) AS discounted_takings, sum(price_ticket - price_paid) AS forgone
FROM priced GROUP BY ALL
