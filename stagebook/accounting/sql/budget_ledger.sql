WITH opened AS (
    SELECT * FROM theater_company WHERE budget IS NOT NULL AND budget_month IS NOT NULL
), amounts AS (
    SELECT dat, id_theater_company, id_theater_hall, id_theater_company <> id_theater_hall AS away,
           coalesce(abs(com_fees_per_rep), 0) + coalesce(abs(prod_costs), 0) AS staging,
           coalesce(abs(travel_costs_per_rep), 0) AS travel, coalesce(abs(global_price), 0) AS price
    FROM representation
), entries AS (
    SELECT id_theater, budget_month AS dat, 'opening' AS source, budget AS amount FROM opened
    UNION ALL
    SELECT id_theater, budget_month, 'donations', coalesce(price_donation, 0)
    FROM donation JOIN opened USING (id_theater)
    UNION ALL SELECT id_theater_company, dat, 'show_costs', -staging FROM amounts
    UNION ALL SELECT id_theater_company, dat, 'show_costs', -travel FROM amounts WHERE away
    UNION ALL SELECT id_theater_company, dat, 'touring_income', price FROM amounts WHERE away
    UNION ALL SELECT id_theater_hall, dat, 'hosting_costs', -price FROM amounts WHERE away
    UNION ALL SELECT id_theater_hall, last_day(dat) + 1, 'box_office', price_ticket FROM ticket_show
), ledger AS (
    SELECT id_theater, dat, sum(amount) AS net_change,
           sum(sum(amount)) OVER (PARTITION BY id_theater ORDER BY dat) AS balance
    FROM entries SEMI JOIN opened USING (id_theater)
    GROUP BY id_theater, dat
)
SELECT * FROM ledger
