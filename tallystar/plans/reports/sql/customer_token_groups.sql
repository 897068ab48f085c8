WITH RECURSIVE links AS (
    SELECT DISTINCT one.token_customer AS a, other.token_customer AS b
    FROM stg_payments AS one JOIN stg_payments AS other USING (payment_id)
    WHERE a <> b
),
reached AS (
    SELECT a, b FROM links
    UNION
    SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS token_customer, min(b) AS group_token, count(DISTINCT b) AS group_size,
    count(DISTINCT chargebacks_id) AS group_chargebacks
FROM reached LEFT JOIN stg_chargebacks AS c ON c.token_customer = b
GROUP BY a
