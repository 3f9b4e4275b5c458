WITH fares(status, fare) AS (
    VALUES ('normal', 25), ('elderly', 20), ('student', 15), ('unemployed', 15), ('child', 10)
), screened AS (
    SELECT DISTINCT sale.*,
           CASE WHEN sold_at IS NULL OR dat IS NULL OR id_ticket IS NULL OR price_ticket IS NULL OR id_show IS NULL
                     OR id_theater_company IS NULL OR id_theater_hall IS NULL OR hall_capacity IS NULL
                     OR id_customer IS NULL THEN 'missing_value'
                WHEN length(label_ticket) > 50 OR length(status_customer) > 50 THEN 'too_long'
                WHEN id_customer NOT IN (SELECT id_customer FROM theater_customer) THEN 'unknown_customer'
                WHEN status_customer IS NOT NULL AND fare IS DISTINCT FROM price_ticket THEN 'wrong_fare'
                WHEN status_customer IS NOT NULL AND NOT EXISTS (
                     FROM theater_customer c WHERE c.id_customer = sale.id_customer AND c.status = status_customer)
                     THEN 'unknown_status'
                WHEN NOT EXISTS (FROM shows s WHERE s.id_show = sale.id_show AND s.id_theater = id_theater_company)
                     THEN 'unknown_show'
                WHEN NOT EXISTS (
                     FROM theater_hall h WHERE h.id_theater = id_theater_hall AND h.hall_capacity = sale.hall_capacity)
                     THEN 'unknown_hall'
                WHEN EXISTS (
                     FROM tickets t WHERE t.id_ticket = sale.id_ticket AND t.price_ticket = sale.price_ticket
                                      AND t.id_show = sale.id_show AND t.id_theater = id_theater_company)
                     THEN 'duplicate_ticket' END AS fault
    FROM ticket_feed sale LEFT JOIN fares ON fares.status = lower(status_customer)
), judged AS (
    SELECT *, coalesce(fault, if(
        seq = min(seq) OVER (PARTITION BY fault, id_ticket, price_ticket, id_show, id_theater_company),
        'accepted', 'duplicate_ticket')) AS verdict
    FROM screened
), sold AS (
    FROM judged WHERE verdict = 'accepted'
), seats AS (
    SELECT *, false AS is_new FROM ticket_show
    UNION ALL
    SELECT *, true FROM (
        SELECT dat, id_ticket, price_ticket, id_show, id_theater_company, id_theater_hall, hall_capacity FROM sold
        EXCEPT FROM ticket_show)
), months AS (
    SELECT id_theater_hall AS id_theater, date_trunc('month', dat)::DATE AS month,
           sum(if(is_new, 0, price_ticket)) AS closed_amount, count(*) FILTER (is_new) AS late_seats,
           sum(if(is_new, price_ticket, 0)) AS late_amount
    FROM seats WHERE dat < DATE '2022-07-01' GROUP BY ALL
)
SELECT months.*, budget + sum(closed_amount + late_amount) OVER (PARTITION BY id_theater) AS budget
FROM months JOIN theater_company USING (id_theater)
QUALIFY late_seats > 0
