SELECT listed_currency AS currency_code, listed_method AS payment_method, dayname(paid_on) AS dia_semana,
    count(*) AS payments, count(DISTINCT paid_on) AS active_days, coalesce(sum(money), 0)::DOUBLE AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY listed_currency, listed_method) AS share
FROM payment_rows
WHERE loadable
GROUP BY listed_currency, listed_method, dia_semana
