WITH RECURSIVE requests AS (
    SELECT DISTINCT * RENAME (dat AS dat_text),
           CASE WHEN regexp_full_match(dat, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dat NOT LIKE '%0000'
                THEN try_strptime(dat, '%d-%m-%Y')::DATE END AS dat
    FROM booking_feed
), screened AS (
    SELECT *, row_number() OVER (PARTITION BY dat ORDER BY seq) AS turn,
           id_show || '/' || id_theater_company AS show,
           CASE WHEN dat_text IS NULL OR id_show IS NULL OR id_theater_company IS NULL OR id_theater_hall IS NULL
                     OR hall_capacity IS NULL
                     OR travel_costs_per_rep + com_fees_per_rep + global_price + prod_costs IS NULL THEN 'missing_value'
                WHEN dat IS NULL THEN 'bad_date'
                WHEN (id_show, id_theater_company) NOT IN (SELECT (id_show, id_theater) FROM shows) THEN 'unknown_show'
                WHEN id_theater_hall NOT IN (SELECT id_theater FROM theater_hall) THEN 'unknown_hall'
                WHEN (id_theater_hall, hall_capacity) NOT IN (SELECT (id_theater, hall_capacity) FROM theater_hall)
                     THEN 'wrong_capacity' END AS fault
    FROM requests
),
-- Walk through each day's requests one by one, carrying the halls and shows that are taken.
walk(dat, turn, seq, verdict, halls, shows_on) AS (
    SELECT dat, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR,
           list(id_theater_hall), list(id_show || '/' || id_theater_company)
    FROM (SELECT DISTINCT dat FROM requests) LEFT JOIN representation USING (dat) GROUP BY dat
    UNION ALL
    SELECT next.dat, next.turn, next.seq,
           coalesce(fault, CASE WHEN list_contains(halls, id_theater_hall) THEN 'hall_taken'
                                WHEN list_contains(shows_on, next.show) THEN 'show_taken'
                                ELSE 'accepted' END) AS outcome,
           if(outcome = 'accepted', list_append(halls, id_theater_hall), halls),
           if(outcome = 'accepted', list_append(shows_on, next.show), shows_on)
    FROM walk JOIN screened next ON next.dat IS NOT DISTINCT FROM walk.dat AND next.turn = walk.turn + 1
), admitted AS (
    SELECT * FROM requests WHERE seq IN (SELECT seq FROM walk WHERE verdict = 'accepted')
), charges(id_theater, dat, amount) AS (
    SELECT id_theater_company, dat,
           if(id_theater_company = id_theater_hall, 0, abs(global_price) - abs(travel_costs_per_rep))
               - abs(com_fees_per_rep) - abs(prod_costs)
    FROM admitted
    UNION ALL
    SELECT id_theater_hall, dat, -abs(global_price) FROM admitted WHERE id_theater_company <> id_theater_hall
)
SELECT id_theater, count(amount) AS bookings, budget + coalesce(sum(amount), 0) AS budget,
       greatest(budget_month, max(dat)) AS budget_month
FROM theater_company company LEFT JOIN charges USING (id_theater)
GROUP BY id_theater, company.budget, company.budget_month
