WITH RECURSIVE requests AS (
    SELECT DISTINCT * RENAME (dat AS dat_text),
           CASE WHEN regexp_full_match(dat, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dat NOT LIKE '%0000'
                THEN try_strptime(dat, '%d-%m-%Y')::DATE END AS dat
    FROM booking_feed
),
-- Keys are compared as text, which is null, and so breaks no rule, if any part of the key is.
show_keys AS (
    SELECT id_show || '/' || id_theater FROM shows
), room_keys AS (
    SELECT id_theater || '/' || hall_capacity FROM theater_hall
), screened AS (
    SELECT *, row_number() OVER (PARTITION BY dat ORDER BY seq) AS turn, id_show || '/' || id_theater_company AS title,
           if(id_theater_company = id_theater_hall, 0, abs(global_price) - abs(travel_costs_per_rep))
               - abs(com_fees_per_rep) - abs(prod_costs) AS amount,
           [if(dat_text || title || id_theater_hall || hall_capacity || travel_costs_per_rep || com_fees_per_rep
               || global_price || prod_costs IS NULL, 'missing_value', NULL),
            if(dat_text IS NOT NULL AND dat IS NULL, 'bad_date', NULL),
            if(id_show || '/' || id_theater_company NOT IN (FROM show_keys) AND title IS NOT NULL, 'unknown_show', NULL),
            if(id_theater_hall NOT IN (SELECT id_theater FROM theater_hall), 'unknown_hall', NULL),
            if(id_theater_hall || '/' || hall_capacity NOT IN (FROM room_keys), 'wrong_capacity', NULL)] AS faults
    FROM requests
),
-- Walk through each day's requests one by one, carrying the halls and shows that are taken.
walk(dat, turn, seq, broken, halls, titles) AS (
    SELECT dat, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR[],
           list(id_theater_hall), list(id_show || '/' || id_theater_company)
    FROM (SELECT DISTINCT dat FROM requests) LEFT JOIN representation USING (dat) GROUP BY dat
    UNION ALL
    SELECT next.dat, next.turn, next.seq,
           faults || [if(list_contains(halls, id_theater_hall), 'hall_taken', NULL),
                      if(list_contains(titles, title), 'show_taken', NULL)] AS outcome,
           if(list_count(outcome) = 0, list_append(halls, id_theater_hall), halls),
           if(list_count(outcome) = 0, list_append(titles, title), titles)
    FROM walk JOIN screened next ON next.dat IS NOT DISTINCT FROM walk.dat AND next.turn = walk.turn + 1
), fares(status, fare) AS (
    VALUES ('normal', 25), ('elderly', 20), ('student', 15), ('unemployed', 15), ('child', 10)
), keyed(table_name, seq, amount, duplicate, key, faults) AS (
    SELECT DISTINCT 'tickets', seq, price_ticket, 'duplicate_ticket',
           id_ticket || '/' || price_ticket || '/' || id_show || '/' || id_theater_company AS ticket,
           [if(ticket || sold_at || dat || id_theater_hall || hall_capacity || id_customer IS NULL, 'missing_value', NULL),
            if(length(label_ticket) > 50 OR length(status_customer) > 50, 'too_long', NULL),
            if(id_customer NOT IN (SELECT id_customer FROM theater_customer), 'unknown_customer', NULL),
            if(status_customer || price_ticket IS NOT NULL AND fare IS DISTINCT FROM price_ticket, 'wrong_fare', NULL),
            if(id_customer || '/' || status_customer NOT IN (SELECT id_customer || '/' || status FROM theater_customer),
               'unknown_status', NULL),
            if(id_show || '/' || id_theater_company NOT IN (FROM show_keys), 'unknown_show', NULL),
            if(id_theater_hall || '/' || hall_capacity NOT IN (FROM room_keys), 'unknown_hall', NULL)]
    FROM ticket_feed LEFT JOIN fares ON fares.status = lower(status_customer)
    UNION ALL
    SELECT DISTINCT 'donation', seq, price_donation, 'duplicate_gift', id_donator || '/' || id_theater AS gift,
           [if(gift || given_at || price_donation IS NULL, 'missing_value', NULL),
            if(duration_donation NOT BETWEEN -9999 AND 9999, 'too_large', NULL),
            if(id_donator NOT IN (SELECT id_donator FROM donators), 'unknown_donor', NULL),
            if(id_theater NOT IN (SELECT id_theater FROM theater_company), 'unknown_company', NULL)]
    FROM donation_feed
), stored AS (
    SELECT id_ticket || '/' || price_ticket || '/' || id_show || '/' || id_theater FROM tickets
    UNION ALL SELECT id_donator || '/' || id_theater FROM donation
), held AS (
    SELECT *, min(if(list_count(faults) = 0, seq, NULL)) OVER (PARTITION BY key) AS holder FROM keyed
), judged AS (
    SELECT 'representation' AS table_name, seq, amount, broken FROM screened JOIN walk USING (seq)
    UNION ALL
    SELECT table_name, seq, amount, faults || [if(key IN (FROM stored) OR seq > holder, duplicate, NULL)] FROM held
)
SELECT table_name, seq, coalesce(list_aggregate(list_sort(broken), 'string_agg', ','), '') AS violations,
       if(violations = '', amount, NULL) AS amount
FROM judged
