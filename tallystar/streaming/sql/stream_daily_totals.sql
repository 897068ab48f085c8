SELECT paid_on AS fecha, currency_code, gateway_code, count(*) AS payments,
    coalesce(sum(money), 0)::DOUBLE AS amount, max(loaded_at) AS last_loaded_at
FROM payment_rows
WHERE paid_on IS NOT NULL
GROUP BY ALL
