SELECT anio, currency_code,
    (row_number() OVER (PARTITION BY anio, currency_code
        ORDER BY money_in - money_out DESC, token_customer))::INT AS place,
    token_customer, payments, money_in::DOUBLE AS paid, money_out::DOUBLE AS disputed,
    (money_in - money_out)::DOUBLE AS net
FROM (
    SELECT year(paid_on) AS anio, currency_code, token_customer, count(*) FILTER (feed = 'payments') AS payments,
        coalesce(sum(money) FILTER (feed = 'payments'), 0) AS money_in,
        coalesce(sum(money) FILTER (feed = 'chargebacks'), 0) AS money_out
    FROM staged
    WHERE paid_on IS NOT NULL AND token_customer IS NOT NULL AND currency_code IS NOT NULL
    GROUP BY ALL
    HAVING payments > 0
)
QUALIFY place <= 20
