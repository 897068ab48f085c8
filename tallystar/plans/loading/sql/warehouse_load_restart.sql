SELECT phase, feed, paid_on AS payment_date, count(*) AS facts, count(*) AS distinct_keys,
    coalesce(sum(money), 0)::DOUBLE AS amount
FROM (
    SELECT 'stopped' AS phase, * FROM landed WHERE loaded_at < TIMESTAMP '2022-12-01'
    UNION ALL
    SELECT 'recovered' AS phase, * FROM landed
)
WHERE loadable
GROUP BY ALL
