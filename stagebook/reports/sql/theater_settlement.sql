WITH visits AS (
    SELECT year(dat)::INTEGER AS year, id_theater_hall AS host, coalesce(abs(global_price), 0) AS price,
           least(id_theater_hall, id_theater_company) AS theater_a,
           greatest(id_theater_hall, id_theater_company) AS theater_b
    FROM representation WHERE id_theater_hall <> id_theater_company
)
SELECT year, theater_a, theater_b, count(*) AS performances, sum(if(host = theater_a, price, 0)) AS a_owes,
       sum(if(host = theater_b, price, 0)) AS b_owes, a_owes - b_owes AS net
FROM visits GROUP BY year, theater_a, theater_b
