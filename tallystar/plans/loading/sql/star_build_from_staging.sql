WITH held AS (
    SELECT 'fact_' || feed AS table_name, money,
        (listed_currency IS NULL)::INT + CASE feed
            WHEN 'payments' THEN (listed_gateway IS NULL)::INT + (listed_method IS NULL)::INT
            ELSE (notified_on IS NULL)::INT + (debited_on IS NULL)::INT END AS null_cells
    FROM staged WHERE loadable
    UNION ALL
    SELECT table_name, 0, 0
    FROM (SELECT table_name, member FROM row_members WHERE is_staged UNION SELECT * FROM listed_members)
)
SELECT table_name, count(null_cells) AS row_count, count(null_cells) AS distinct_keys,
    coalesce(sum(null_cells), 0)::BIGINT AS null_keys, 0::BIGINT AS orphan_keys,
    coalesce(sum(money), 0)::DOUBLE AS amount
FROM (
    SELECT unnest(['tiempo_dim', 'divisa_dim', 'gateway_dim', 'metodopago_dim',
                   'fact_payments', 'fact_chargebacks']) AS table_name
) LEFT JOIN held USING (table_name)
GROUP BY table_name
