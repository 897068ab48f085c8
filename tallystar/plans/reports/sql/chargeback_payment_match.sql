WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY feed, token_customer, paid_on, currency_code, amount
        ORDER BY source_id) AS place
    FROM match_rows
)
SELECT c.source_id AS chargebacks_id, token_customer, paid_on, currency_code, amount,
    max(p.source_id) FILTER (p.place = c.place) AS payment_id, count(p.source_id) AS candidates
FROM (FROM placed WHERE feed = 'chargebacks') AS c
LEFT JOIN (FROM placed WHERE feed = 'payments') AS p USING (token_customer, paid_on, currency_code, amount)
GROUP BY ALL
