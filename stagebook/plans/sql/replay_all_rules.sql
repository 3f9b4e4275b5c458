WITH RECURSIVE requests AS (
    SELECT DISTINCT * RENAME (dat AS dat_text),
           CASE WHEN regexp_full_match(dat, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dat NOT LIKE '%0000'
                THEN try_strptime(dat, '%d-%m-%Y')::DATE END AS dat
    FROM booking_feed WHERE (year(booked_at) > 2022) IS NOT TRUE
), screened AS (
    SELECT *, row_number() OVER (PARTITION BY dat ORDER BY booked_at NULLS LAST, seq) AS turn,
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
), fares(status, fare) AS (
    VALUES ('normal', 25), ('elderly', 20), ('student', 15), ('unemployed', 15), ('child', 10)
), checked AS (
    SELECT DISTINCT sale.*,
           CASE WHEN sold_at IS NULL OR dat IS NULL OR id_ticket IS NULL OR price_ticket IS NULL OR id_show IS NULL
                     OR id_theater_company IS NULL OR id_theater_hall IS NULL OR hall_capacity IS NULL
                     OR id_customer IS NULL THEN 'missing_value'
                WHEN length(label_ticket) > 50 OR length(status_customer) > 50 THEN 'too_long'
                WHEN id_customer NOT IN (SELECT id_customer FROM theater_customer) THEN 'unknown_customer'
                WHEN status_customer IS NOT NULL AND fare IS DISTINCT FROM price_ticket THEN 'wrong_fare'
                WHEN status_customer IS NOT NULL AND NOT EXISTS (
                     FROM theater_customer c WHERE c.id_customer = sale.id_customer AND c.status = status_customer)
                     THEN 'unknown_status'
                WHEN NOT EXISTS (FROM shows s WHERE s.id_show = sale.id_show AND s.id_theater = id_theater_company)
                     THEN 'unknown_show'
                WHEN NOT EXISTS (
                     FROM theater_hall h WHERE h.id_theater = id_theater_hall AND h.hall_capacity = sale.hall_capacity)
                     THEN 'unknown_hall'
                WHEN EXISTS (
                     FROM tickets t WHERE t.id_ticket = sale.id_ticket AND t.price_ticket = sale.price_ticket
                                      AND t.id_show = sale.id_show AND t.id_theater = id_theater_company)
                     THEN 'duplicate_ticket' END AS fault
    FROM ticket_feed sale LEFT JOIN fares ON fares.status = lower(status_customer)
    WHERE year(sold_at) <= 2022
), judged AS (
    SELECT *, coalesce(fault, if(
        seq = first(seq) OVER (
            PARTITION BY fault, id_ticket, price_ticket, id_show, id_theater_company ORDER BY sold_at, seq),
        'accepted', 'duplicate_ticket')) AS verdict
    FROM checked
), schedule AS (
    FROM representation
    UNION ALL BY NAME
    FROM requests
    WHERE seq IN (SELECT seq FROM walk WHERE verdict = 'accepted')
), seats AS (
    FROM ticket_show
    UNION ALL BY NAME
    FROM judged
    ANTI JOIN ticket_show
        USING (dat, id_ticket, price_ticket, id_show, id_theater_company, id_theater_hall, hall_capacity)
    WHERE verdict = 'accepted'
), gifts AS (
    SELECT id_theater, budget_month AS start, price_donation, duration_donation
    FROM donation JOIN theater_company USING (id_theater) SEMI JOIN donators USING (id_donator)
    WHERE price_donation IS NOT NULL AND budget_month IS NOT NULL
    UNION ALL
    SELECT id_theater, given_at::DATE, price_donation, duration_donation
    FROM donation_feed SEMI JOIN theater_company USING (id_theater) SEMI JOIN donators USING (id_donator)
         ANTI JOIN donation USING (id_donator, id_theater)
    WHERE year(given_at) <= 2022 AND price_donation IS NOT NULL AND coalesce(duration_donation, 0) BETWEEN -9999 AND 9999
    QUALIFY row_number() OVER (PARTITION BY id_donator, id_theater ORDER BY given_at, seq) = 1
), instalments AS (
    SELECT id_theater, price_donation, (start + to_months(later::INTEGER))::DATE AS dat, dat <= DATE '2022-12-31' AS due
    FROM (SELECT *, unnest(range(greatest(duration_donation, 1))) AS later FROM gifts)
), entries(id_theater, dat, performed, given, taken) AS (
    SELECT id_theater_company, dat,
           if(id_theater_company = id_theater_hall, 0,
              coalesce(abs(global_price), 0) - coalesce(abs(travel_costs_per_rep), 0))
               - coalesce(abs(com_fees_per_rep), 0) - coalesce(abs(prod_costs), 0),
           NULL::DECIMAL(15, 2), NULL::DECIMAL(15, 2)
    FROM schedule
    UNION ALL
    SELECT id_theater_hall, dat, -coalesce(abs(global_price), 0), NULL, NULL
    FROM schedule WHERE id_theater_company <> id_theater_hall
    UNION ALL SELECT id_theater, dat, NULL, price_donation, NULL FROM instalments WHERE due
    UNION ALL SELECT id_theater_hall, last_day(dat) + 1, NULL, NULL, price_ticket FROM seats WHERE year(dat) <= 2022
)
SELECT id_theater, count(performed) AS performances, coalesce(sum(performed), 0) AS performance_result,
       coalesce(sum(given), 0) AS donated, coalesce(sum(taken), 0) AS box_office,
       budget + performance_result + donated + box_office AS budget, greatest(budget_month, max(dat)) AS budget_month
FROM theater_company company LEFT JOIN entries USING (id_theater)
GROUP BY id_theater, company.budget, company.budget_month
