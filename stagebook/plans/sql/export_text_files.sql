WITH measures(table_name, column_name, measured) AS (
    SELECT 'theater_hall', 'id_theater', list(id_theater)::DECIMAL(38, 2)[] FROM theater_hall
    UNION ALL
    SELECT 'theater_hall', 'label_theater', list(length(label_theater))::DECIMAL(38, 2)[] FROM theater_hall
    UNION ALL
    SELECT 'theater_hall', 'hall_capacity', list(hall_capacity)::DECIMAL(38, 2)[] FROM theater_hall
    UNION ALL
    SELECT 'theater_hall', 'city_hall', list(length(city_hall))::DECIMAL(38, 2)[] FROM theater_hall
    UNION ALL
    SELECT 'theater_company', 'id_theater', list(id_theater)::DECIMAL(38, 2)[] FROM theater_company
    UNION ALL
    SELECT 'theater_company', 'label_theater', list(length(label_theater))::DECIMAL(38, 2)[] FROM theater_company
    UNION ALL
    SELECT 'theater_company', 'hall_capacity', list(hall_capacity)::DECIMAL(38, 2)[] FROM theater_company
    UNION ALL
    SELECT 'theater_company', 'budget', list(budget)::DECIMAL(38, 2)[] FROM theater_company
    UNION ALL
    SELECT 'theater_company', 'budget_month', list(budget_month - DATE '1970-01-01')::DECIMAL(38, 2)[]
    FROM theater_company
    UNION ALL
    SELECT 'shows', 'id_show', list(id_show)::DECIMAL(38, 2)[] FROM shows
    UNION ALL
    SELECT 'shows', 'label_show', list(length(label_show))::DECIMAL(38, 2)[] FROM shows
    UNION ALL
    SELECT 'shows', 'id_theater', list(id_theater)::DECIMAL(38, 2)[] FROM shows
    UNION ALL
    SELECT 'theater_customer', 'id_customer', list(id_customer)::DECIMAL(38, 2)[] FROM theater_customer
    UNION ALL
    SELECT 'theater_customer', 'name_customer', list(length(name_customer))::DECIMAL(38, 2)[] FROM theater_customer
    UNION ALL
    SELECT 'theater_customer', 'age', list(age)::DECIMAL(38, 2)[] FROM theater_customer
    UNION ALL
    SELECT 'theater_customer', 'status', list(length(status))::DECIMAL(38, 2)[] FROM theater_customer
    UNION ALL
    SELECT 'theater_customer', 'id_status', list(id_status)::DECIMAL(38, 2)[] FROM theater_customer
    UNION ALL
    SELECT 'donators', 'id_donator', list(id_donator)::DECIMAL(38, 2)[] FROM donators
    UNION ALL
    SELECT 'donators', 'label_donator', list(length(label_donator))::DECIMAL(38, 2)[] FROM donators
    UNION ALL
    SELECT 'donation', 'id_donator', list(id_donator)::DECIMAL(38, 2)[] FROM donation
    UNION ALL
    SELECT 'donation', 'id_theater', list(id_theater)::DECIMAL(38, 2)[] FROM donation
    UNION ALL
    SELECT 'donation', 'price_donation', list(price_donation)::DECIMAL(38, 2)[] FROM donation
    UNION ALL
    SELECT 'donation', 'duration_donation', list(duration_donation)::DECIMAL(38, 2)[] FROM donation
    UNION ALL
    SELECT 'representation', 'dat', list(dat - DATE '1970-01-01')::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'representation', 'id_show', list(id_show)::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'representation', 'id_theater_company', list(id_theater_company)::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'representation', 'id_theater_hall', list(id_theater_hall)::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'representation', 'hall_capacity', list(hall_capacity)::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'representation', 'travel_costs_per_rep', list(travel_costs_per_rep)::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'representation', 'com_fees_per_rep', list(com_fees_per_rep)::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'representation', 'global_price', list(global_price)::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'representation', 'prod_costs', list(prod_costs)::DECIMAL(38, 2)[] FROM representation
    UNION ALL
    SELECT 'tickets', 'id_ticket', list(id_ticket)::DECIMAL(38, 2)[] FROM tickets
    UNION ALL
    SELECT 'tickets', 'label_ticket', list(length(label_ticket))::DECIMAL(38, 2)[] FROM tickets
    UNION ALL
    SELECT 'tickets', 'price_ticket', list(price_ticket)::DECIMAL(38, 2)[] FROM tickets
    UNION ALL
    SELECT 'tickets', 'id_show', list(id_show)::DECIMAL(38, 2)[] FROM tickets
    UNION ALL
    SELECT 'tickets', 'id_theater', list(id_theater)::DECIMAL(38, 2)[] FROM tickets
    UNION ALL
    SELECT 'tickets', 'id_customer', list(id_customer)::DECIMAL(38, 2)[] FROM tickets
    UNION ALL
    SELECT 'tickets', 'status_customer', list(length(status_customer))::DECIMAL(38, 2)[] FROM tickets
    UNION ALL
    SELECT 'payment_date', 'dat', list(dat - DATE '1970-01-01')::DECIMAL(38, 2)[] FROM payment_date
    UNION ALL
    SELECT 'payment_date', 'id_ticket', list(id_ticket)::DECIMAL(38, 2)[] FROM payment_date
    UNION ALL
    SELECT 'payment_date', 'price_ticket', list(price_ticket)::DECIMAL(38, 2)[] FROM payment_date
    UNION ALL
    SELECT 'payment_date', 'id_show', list(id_show)::DECIMAL(38, 2)[] FROM payment_date
    UNION ALL
    SELECT 'payment_date', 'id_theater', list(id_theater)::DECIMAL(38, 2)[] FROM payment_date
    UNION ALL
    SELECT 'ticket_show', 'dat', list(dat - DATE '1970-01-01')::DECIMAL(38, 2)[] FROM ticket_show
    UNION ALL
    SELECT 'ticket_show', 'id_ticket', list(id_ticket)::DECIMAL(38, 2)[] FROM ticket_show
    UNION ALL
    SELECT 'ticket_show', 'price_ticket', list(price_ticket)::DECIMAL(38, 2)[] FROM ticket_show
    UNION ALL
    SELECT 'ticket_show', 'id_show', list(id_show)::DECIMAL(38, 2)[] FROM ticket_show
    UNION ALL
    SELECT 'ticket_show', 'id_theater_company', list(id_theater_company)::DECIMAL(38, 2)[] FROM ticket_show
    UNION ALL
    SELECT 'ticket_show', 'id_theater_hall', list(id_theater_hall)::DECIMAL(38, 2)[] FROM ticket_show
    UNION ALL
    SELECT 'ticket_show', 'hall_capacity', list(hall_capacity)::DECIMAL(38, 2)[] FROM ticket_show
)
SELECT table_name, column_name, coalesce(len(measured), 0) AS n_rows,
       n_rows - coalesce(list_count(measured), 0) AS n_nulls, coalesce(list_sum(measured), 0) AS total
FROM measures
