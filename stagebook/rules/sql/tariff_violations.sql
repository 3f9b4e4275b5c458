WITH fares(status, fare) AS (
    VALUES ('normal', 25), ('elderly', 20), ('student', 15), ('unemployed', 15), ('child', 10)
)
SELECT id_ticket, price_ticket, id_show, id_theater, status_customer, fare::DECIMAL(15, 2) AS expected_price,
       'wrong_fare' AS rule, -20007 AS error_code
FROM tickets LEFT JOIN fares ON status = lower(status_customer)
WHERE status_customer IS NOT NULL AND fare IS DISTINCT FROM price_ticket
