WITH matched AS (
    SELECT *, (SELECT min(dat) FROM payment_date payment
               WHERE payment.id_ticket = seat.id_ticket AND payment.price_ticket = seat.price_ticket
                 AND payment.id_show = seat.id_show AND id_theater = id_theater_company) AS paid_on
    FROM ticket_show seat
)
SELECT *, (paid_on - dat)::INTEGER AS days_late FROM matched WHERE (paid_on <= dat) IS NOT TRUE
