SELECT year(paid_on) AS anio, month(paid_on) AS mes, listed_currency AS currency_code, count(*) AS payments,
    coalesce(sum(money), 0)::DOUBLE AS amount
FROM payment_rows
WHERE loadable
GROUP BY ALL
