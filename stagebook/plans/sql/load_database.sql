WITH halls AS (
    SELECT * FROM theater_hall
    QUALIFY (label_theater IS NULL OR count(*) OVER (PARTITION BY label_theater) = 1)
        AND (length(label_theater) > 50 OR length(city_hall) > 50 OR abs(hall_capacity::BIGINT) > 9999) IS NOT TRUE
), donors AS (
    SELECT * FROM donators
    QUALIFY label_donator IS NULL OR (count(*) OVER (PARTITION BY label_donator) = 1 AND length(label_donator) <= 50)
), customers AS (
    SELECT * FROM theater_customer
    WHERE (length(name_customer) > 50 OR length(status) > 50 OR abs(age::BIGINT) > 9999) IS NOT TRUE
), companies AS (
    SELECT * FROM (
        SELECT * FROM theater_company QUALIFY label_theater IS NULL OR count(*) OVER (PARTITION BY label_theater) = 1
    )
    WHERE (length(label_theater) > 50 OR abs(budget) > 9999999.99) IS NOT TRUE
      AND (hall_capacity IS NULL OR (id_theater, hall_capacity) IN (SELECT (id_theater, hall_capacity) FROM halls))
), productions AS (
    SELECT * FROM shows SEMI JOIN companies USING (id_theater) WHERE (length(label_show) > 50) IS NOT TRUE
), gifts AS (
    SELECT * FROM donation SEMI JOIN companies USING (id_theater) SEMI JOIN donors USING (id_donator)
    WHERE (abs(duration_donation::BIGINT) > 9999) IS NOT TRUE
), performances AS (
    SELECT * FROM representation
    WHERE (id_show, id_theater_company) IN (SELECT (id_show, id_theater) FROM productions)
      AND (id_theater_hall, hall_capacity) IN (SELECT (id_theater, hall_capacity) FROM halls)
), issued AS (
    SELECT * FROM tickets SEMI JOIN productions USING (id_show, id_theater)
    WHERE (length(label_ticket) > 50) IS NOT TRUE
      AND (status_customer IS NULL OR (id_customer, status_customer) IN (SELECT (id_customer, status) FROM customers))
), payments AS (
    SELECT * FROM payment_date SEMI JOIN issued USING (id_ticket, price_ticket, id_show, id_theater)
), seats AS (
    SELECT * FROM (SELECT *, id_theater_company AS id_theater FROM ticket_show)
    SEMI JOIN issued USING (id_ticket, price_ticket, id_show, id_theater)
    WHERE (id_theater_hall, hall_capacity) IN (SELECT (id_theater, hall_capacity) FROM halls)
), counts(table_name, rows_read, rows_loaded) AS (
    SELECT 'theater_hall', count(*), (SELECT count(*) FROM halls) FROM theater_hall
    UNION ALL SELECT 'donators', count(*), (SELECT count(*) FROM donors) FROM donators
    UNION ALL SELECT 'theater_customer', count(*), (SELECT count(*) FROM customers) FROM theater_customer
    UNION ALL SELECT 'theater_company', count(*), (SELECT count(*) FROM companies) FROM theater_company
    UNION ALL SELECT 'shows', count(*), (SELECT count(*) FROM productions) FROM shows
    UNION ALL SELECT 'donation', count(*), (SELECT count(*) FROM gifts) FROM donation
    UNION ALL SELECT 'representation', count(*), (SELECT count(*) FROM performances) FROM representation
    UNION ALL SELECT 'tickets', count(*), (SELECT count(*) FROM issued) FROM tickets
    UNION ALL SELECT 'payment_date', count(*), (SELECT count(*) FROM payments) FROM payment_date
    UNION ALL SELECT 'ticket_show', count(*), (SELECT count(*) FROM seats) FROM ticket_show
)
SELECT *, rows_read - rows_loaded AS rows_rejected FROM counts
