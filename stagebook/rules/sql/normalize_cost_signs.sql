WITH signed AS (
    SELECT *,
           if(id_theater_company = id_theater_hall, 0, -abs(travel_costs_per_rep)) AS travel,
           if(id_theater_company = id_theater_hall, 0, abs(global_price)) AS price
    FROM representation
)
SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity,
       travel AS travel_costs_per_rep, -abs(com_fees_per_rep) AS com_fees_per_rep,
       price AS global_price, -abs(prod_costs) AS prod_costs,
       (travel IS DISTINCT FROM signed.travel_costs_per_rep OR price IS DISTINCT FROM signed.global_price
           OR signed.com_fees_per_rep > 0 OR signed.prod_costs > 0) IS TRUE AS changed
FROM signed
