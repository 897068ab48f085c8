SELECT feed, paid_on AS fecha, listed_currency AS currency_code, count(*) AS facts, count(*) AS distinct_keys,
    coalesce(sum(money), 0)::DOUBLE AS amount
FROM staged
WHERE loadable
GROUP BY ALL
