SELECT year(paid_on) AS anio, listed_gateway AS gateway_code, listed_method AS payment_method,
    count(*) AS payments
FROM payment_rows
WHERE loadable
GROUP BY ALL
