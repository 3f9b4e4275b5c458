WITH RECURSIVE visits AS (
    SELECT id_theater_company AS producer, id_theater_hall AS host,
           abs(global_price) AS price, abs(travel_costs_per_rep) AS travel
    FROM representation WHERE id_theater_company <> id_theater_hall
), entries(id_theater, amount) AS (
    SELECT id_theater, budget FROM theater_company
    UNION ALL SELECT id_theater, price_donation FROM donation
    UNION ALL SELECT id_theater_hall, price_ticket FROM ticket_show
    UNION ALL SELECT id_theater_company, -abs(com_fees_per_rep) FROM representation
    UNION ALL SELECT id_theater_company, -abs(prod_costs) FROM representation
    UNION ALL SELECT producer, -travel FROM visits
    UNION ALL SELECT producer, price FROM visits
    UNION ALL SELECT host, -price FROM visits
), balances AS (
    SELECT id_theater, sum(amount) AS balance
    FROM entries JOIN theater_company USING (id_theater) WHERE budget IS NOT NULL GROUP BY ALL
),
-- Each wave lists all companies that have failed so far.
waves(wave, failed) AS (
    SELECT 0, list(id_theater) FROM balances WHERE balance < 0
    UNION ALL
    SELECT wave + 1, list_concat(failed, list(id_theater))
    FROM (
        SELECT wave, failed, id_theater
        FROM waves JOIN visits ON list_contains(failed, host) JOIN balances ON id_theater = producer
        WHERE NOT list_contains(failed, id_theater)
        GROUP BY wave, failed, id_theater, balance HAVING balance < sum(price)
    )
    GROUP BY wave, failed
), failures AS (
    SELECT id_theater, min(wave) AS failed_round
    FROM (SELECT wave, unnest(failed) AS id_theater FROM waves) GROUP BY ALL
)
SELECT id_theater, failed_round, balance,
       (SELECT coalesce(sum(price), 0) FROM visits
        WHERE producer = this.id_theater AND host IN (SELECT id_theater FROM failures)) AS lost
FROM failures this JOIN balances USING (id_theater)
