SELECT payment_month, listed_currency AS currency_code, listed_gateway AS gateway_code, count(*) AS payments,
    count(DISTINCT token_customer) AS customers, coalesce(sum(money), 0)::DOUBLE AS amount,
    max(max(loaded_at)) OVER (PARTITION BY payment_month) >= TIMESTAMP '2022-09-01' AS refreshed
FROM (SELECT *, date_trunc('month', paid_on)::DATE AS payment_month FROM payment_rows WHERE loadable)
GROUP BY payment_month, listed_currency, listed_gateway
