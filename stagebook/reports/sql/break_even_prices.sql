WITH outlays AS (
    SELECT *, (100 * if(id_theater_company = id_theater_hall,
                        abs(com_fees_per_rep) + abs(prod_costs), abs(global_price))::DECIMAL(25, 2))::BIGINT AS cents
    FROM representation
)
SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity, cents * 0.01 AS to_recover,
       if(hall_capacity > 0, (cents + hall_capacity - 1) // hall_capacity * 0.01, NULL) AS sold_out_price,
       (cents + 2499) // 2500 AS seats_needed
FROM outlays
