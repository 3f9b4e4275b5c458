WITH requests AS (SELECT DISTINCT * FROM booking_feed), sales AS (SELECT DISTINCT * FROM ticket_feed),
texts(table_name, column_name, value) AS (
    SELECT 'theater_hall', 'label_theater', label_theater FROM theater_hall
    UNION ALL SELECT 'theater_hall', 'city_hall', city_hall FROM theater_hall
    UNION ALL SELECT 'theater_company', 'label_theater', label_theater FROM theater_company
    UNION ALL SELECT 'shows', 'label_show', label_show FROM shows
    UNION ALL SELECT 'theater_customer', 'name_customer', name_customer FROM theater_customer
    UNION ALL SELECT 'theater_customer', 'status', status FROM theater_customer
    UNION ALL SELECT 'donators', 'label_donator', label_donator FROM donators
    UNION ALL SELECT 'tickets', 'label_ticket', label_ticket FROM tickets
    UNION ALL SELECT 'tickets', 'status_customer', status_customer FROM tickets
    UNION ALL SELECT 'ticket_feed', 'label_ticket', label_ticket FROM sales
    UNION ALL SELECT 'ticket_feed', 'status_customer', status_customer FROM sales
), numbers(table_name, column_name, value) AS (
    SELECT 'theater_customer', 'age', age FROM theater_customer
    UNION ALL SELECT 'donation', 'duration_donation', duration_donation FROM donation
    UNION ALL SELECT 'theater_hall', 'hall_capacity', hall_capacity FROM theater_hall
    UNION ALL SELECT 'theater_company', 'hall_capacity', hall_capacity FROM theater_company
    UNION ALL SELECT 'representation', 'hall_capacity', hall_capacity FROM representation
    UNION ALL SELECT 'ticket_show', 'hall_capacity', hall_capacity FROM ticket_show
    UNION ALL SELECT 'booking_feed', 'hall_capacity', hall_capacity FROM requests
    UNION ALL SELECT 'ticket_feed', 'hall_capacity', hall_capacity FROM sales
), beyond(table_name, column_name, bad_value) AS (
    SELECT * FROM texts WHERE length(value) > 50
    UNION ALL SELECT table_name, column_name, value::VARCHAR FROM numbers WHERE abs(value::BIGINT) > 9999
    UNION ALL SELECT 'theater_company', 'budget', budget::VARCHAR FROM theater_company WHERE abs(budget) > 9999999.99
)
SELECT *, count(*) AS n_rows FROM beyond GROUP BY ALL
