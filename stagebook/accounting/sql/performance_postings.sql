WITH amounts AS (
    SELECT dat, id_theater_company AS producer, id_theater_hall AS host,
           coalesce(abs(com_fees_per_rep), 0) + coalesce(abs(prod_costs), 0) AS staging,
           coalesce(abs(travel_costs_per_rep), 0) AS travel, coalesce(abs(global_price), 0) AS price
    FROM representation
), entries(id_theater, dat, kind, amount) AS (
    SELECT producer, dat, 'home', -staging FROM amounts WHERE producer = host
    UNION ALL SELECT producer, dat, 'producer', price - travel - staging FROM amounts WHERE producer <> host
    UNION ALL SELECT host, dat, 'host', -price FROM amounts WHERE producer <> host
)
SELECT * FROM entries SEMI JOIN theater_company USING (id_theater)
