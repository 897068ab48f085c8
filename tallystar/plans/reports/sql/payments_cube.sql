SELECT listed_currency AS currency_code, grouping(anio, listed_gateway, listed_method)::INT AS totalled, anio,
    listed_gateway AS gateway_code, listed_method AS payment_method, count(*) AS payments,
    count(DISTINCT token_customer) AS customers, coalesce(sum(money), 0)::DOUBLE AS amount
FROM (SELECT *, year(paid_on) AS anio FROM payment_rows WHERE loadable)
GROUP BY listed_currency, CUBE (anio, listed_gateway, listed_method)
