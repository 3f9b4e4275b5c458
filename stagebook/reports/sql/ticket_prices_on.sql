SELECT price_ticket FROM ticket_show WHERE dat = '2021-08-30' ORDER BY ALL DESC
