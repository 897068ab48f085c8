SELECT c.chargebacks_id, min(p.payment_id) AS payment_id, count(DISTINCT p.payment_id) AS candidates,
    min(greatest(c.loaded_at, p.loaded_at)) AS matched_at
FROM chargeback_rows AS c JOIN payment_rows AS p USING (token_customer, paid_on, currency_code, amount)
WHERE c.chargebacks_id IS NOT NULL AND p.payment_id IS NOT NULL AND c.money IS NOT NULL
    AND p.loaded_at BETWEEN c.loaded_at - INTERVAL 180 DAYS AND c.loaded_at + INTERVAL 180 DAYS
GROUP BY ALL
