WITH instalments AS (
    SELECT *, unnest(generate_series(1, if(duration_donation > 1, duration_donation, 1)))::INTEGER AS instalment
    FROM donation WHERE price_donation IS NOT NULL
)
SELECT id_donator, id_theater, instalment, (budget_month + to_months(instalment - 1))::DATE AS dat,
       'donation' AS kind, price_donation AS amount
FROM instalments JOIN theater_company USING (id_theater) WHERE budget_month IS NOT NULL
