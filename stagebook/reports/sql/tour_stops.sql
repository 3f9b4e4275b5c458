WITH numbered AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY id_show, id_theater_company ORDER BY dat, id_theater_hall, hall_capacity) AS in_show,
           row_number() OVER (
               PARTITION BY id_show, id_theater_company, id_theater_hall ORDER BY dat, hall_capacity) AS in_hall
    FROM representation
), stops AS (
    SELECT id_show, id_theater_company, id_theater_hall, min(in_show) AS first_row,
           min(dat) AS first_dat, max(dat) AS last_dat, count(*) AS performances,
           sum(if(id_theater_company = id_theater_hall, 0, coalesce(abs(travel_costs_per_rep), 0))) AS travel_costs
    FROM numbered GROUP BY id_show, id_theater_company, id_theater_hall, in_show - in_hall
)
SELECT id_show, id_theater_company, (row_number() OVER tour)::INTEGER AS stop_no, id_theater_hall,
       first_dat, last_dat, performances, travel_costs,
       (first_dat - lag(last_dat) OVER tour)::INTEGER AS days_since_previous
FROM stops WINDOW tour AS (PARTITION BY id_show, id_theater_company ORDER BY first_row)
