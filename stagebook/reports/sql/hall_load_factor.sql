WITH sold AS (
    SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity, count(*) AS seats_sold
    FROM ticket_show GROUP BY ALL
),
-- The mean is kept as a fraction of integers, over a common multiple of the hall's capacities.
common AS (
    SELECT id_theater_hall,
           list_reduce(list(DISTINCT abs(hall_capacity::HUGEINT)), lambda a, b: lcm(a, b)) AS multiple
    FROM sold WHERE hall_capacity <> 0 GROUP BY ALL
), means AS (
    SELECT id_theater_hall,
           sum(seats_sold * (multiple // hall_capacity)) AS above, sum(multiple) AS below,
           (sign(above) * ((200 * abs(above) + below) // (2 * below)))::DECIMAL(12, 0) * 0.01 AS average_load_factor
    FROM sold JOIN common USING (id_theater_hall) WHERE hall_capacity <> 0 GROUP BY id_theater_hall
)
SELECT DISTINCT id_theater_hall, label_theater AS hall_label, average_load_factor
FROM sold JOIN theater_hall ON id_theater = id_theater_hall LEFT JOIN means USING (id_theater_hall)
