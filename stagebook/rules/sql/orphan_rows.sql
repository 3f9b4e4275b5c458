WITH needed(child_table, parent_table, key_value) AS (
    SELECT 'theater_company', 'theater_hall', id_theater || '|' || hall_capacity FROM theater_company
    UNION ALL SELECT 'representation', 'theater_hall', id_theater_hall || '|' || hall_capacity FROM representation
    UNION ALL SELECT 'ticket_show', 'theater_hall', id_theater_hall || '|' || hall_capacity FROM ticket_show
    UNION ALL SELECT 'shows', 'theater_company', id_theater::VARCHAR FROM shows
    UNION ALL SELECT 'donation', 'theater_company', id_theater::VARCHAR FROM donation
    UNION ALL SELECT 'donation', 'donators', id_donator::VARCHAR FROM donation
    UNION ALL SELECT 'tickets', 'shows', id_show || '|' || id_theater FROM tickets
    UNION ALL SELECT 'representation', 'shows', id_show || '|' || id_theater_company FROM representation
    UNION ALL SELECT 'tickets', 'theater_customer', id_customer || '|' || status_customer FROM tickets
    UNION ALL
    SELECT 'payment_date', 'tickets', concat_ws('|', id_ticket, price_ticket, id_show, id_theater) FROM payment_date
    UNION ALL
    SELECT 'ticket_show', 'tickets', concat_ws('|', id_ticket, price_ticket, id_show, id_theater_company)
    FROM ticket_show
), stored(parent_table, key_value) AS (
    SELECT 'theater_hall', id_theater || '|' || hall_capacity FROM theater_hall
    UNION ALL SELECT 'theater_company', id_theater::VARCHAR FROM theater_company
    UNION ALL SELECT 'donators', id_donator::VARCHAR FROM donators
    UNION ALL SELECT 'shows', id_show || '|' || id_theater FROM shows
    UNION ALL SELECT 'theater_customer', id_customer || '|' || status FROM theater_customer
    UNION ALL SELECT 'tickets', concat_ws('|', id_ticket, price_ticket, id_show, id_theater) FROM tickets
)
SELECT *, count(*) AS n_rows
FROM needed ANTI JOIN stored USING (parent_table, key_value) WHERE key_value IS NOT NULL GROUP BY ALL
