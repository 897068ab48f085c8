SELECT source_id, paid_on AS fecha,
    CASE WHEN listed_currency IS NOT NULL
        OR currency_code IN (SELECT member FROM row_members WHERE is_staged AND table_name = 'divisa_dim')
        THEN currency_code END AS currency_code,
    gateway_code, payment_method, amount
FROM payment_rows
WHERE loadable
