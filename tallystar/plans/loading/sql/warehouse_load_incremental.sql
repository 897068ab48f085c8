WITH runs (run, cutoff) AS (
    VALUES (1, TIMESTAMP '2022-11-01'), (2, TIMESTAMP '2022-12-01'),
        (3, TIMESTAMP 'infinity'), (4, TIMESTAMP 'infinity')
),
held AS (
    SELECT run, 'fact_' || feed AS table_name FROM runs JOIN landed ON loaded_at < cutoff WHERE loadable
    UNION ALL
    SELECT run, table_name FROM (
        SELECT run, table_name, member FROM runs JOIN row_members ON loaded_at < cutoff WHERE NOT is_staged
        UNION
        SELECT run, table_name, member FROM runs JOIN listed_members
            ON cutoff > (SELECT min(loaded_at) FROM landed)
    )
),
totals AS (
    SELECT run, table_name, count(held.run) AS rows_total
    FROM (
        SELECT run, unnest(['tiempo_dim', 'divisa_dim', 'gateway_dim', 'metodopago_dim',
                            'fact_payments', 'fact_chargebacks']) AS table_name
        FROM runs
    ) LEFT JOIN held USING (run, table_name)
    GROUP BY ALL
)
SELECT run, table_name,
    rows_total - lag(rows_total, 1, 0) OVER (PARTITION BY table_name ORDER BY run) AS rows_added,
    rows_total, rows_total AS distinct_keys
FROM totals
