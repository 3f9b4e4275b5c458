WITH first_seen AS (
    SELECT DISTINCT ON (dat, id_show, id_theater_company, id_theater_hall, hall_capacity, id_ticket) *
    FROM (FROM ticket_feed UNION ALL BY NAME FROM ticket_show)
    WHERE COLUMNS(['id_ticket', 'dat', 'id_show', 'id_theater_company', 'id_theater_hall']) IS NOT NULL
    ORDER BY seq NULLS FIRST
)
SELECT dat, id_show, id_theater_company, id_theater_hall, hall_capacity, seq,
       (dat - sold_at::DATE)::INTEGER AS days_ahead
FROM first_seen
QUALIFY seq IS NOT NULL AND hall_capacity = row_number() OVER (
    PARTITION BY dat, id_show, id_theater_company, id_theater_hall, hall_capacity ORDER BY seq NULLS FIRST)
