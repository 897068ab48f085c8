SELECT feed, paid_on AS payment_date, count(*) AS facts_before, count(*) FILTER (stays) AS facts_after,
    count(*) FILTER (stays) AS kept_ids, coalesce(sum(money) FILTER (stays), 0)::DOUBLE AS amount
FROM (SELECT *, loaded_at::DATE NOT BETWEEN DATE '2022-11-28' AND DATE '2022-12-06' AS stays FROM landed)
WHERE loadable
GROUP BY feed, paid_on
