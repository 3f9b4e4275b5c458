WITH sales AS (
    SELECT DISTINCT * FROM ticket_feed
    WHERE COLUMNS(['sold_at', 'price_ticket', 'dat', 'id_show', 'id_theater_company', 'id_theater_hall',
                   'hall_capacity']) IS NOT NULL
), counted AS (
    SELECT *, (dat - sold_at::DATE)::INTEGER AS lead_days, row_number() OVER (
        PARTITION BY dat, id_show, id_theater_company, id_theater_hall, hall_capacity
        ORDER BY seq NULLS FIRST) - 1 AS sold_before
    FROM (FROM sales UNION ALL BY NAME FROM ticket_show)
)
SELECT seq, lead_days, sold_before,
       CASE WHEN lead_days = 0 AND 100 * sold_before < 3 * hall_capacity::BIGINT THEN 0.50
            WHEN lead_days = 0 AND 2 * sold_before < hall_capacity THEN 0.70
            WHEN lead_days BETWEEN 0 AND 15 THEN 0.80
            ELSE 1.00 END AS factor,
       round(price_ticket * factor, 2) AS price_paid
FROM counted WHERE seq IS NOT NULL
