SELECT feed, source_id, loaded_at, column_name, column_name <> 'currency_code' AS blocks_load
FROM (
    SELECT *, 'currency_code' AS column_name FROM payment_rows WHERE currency_code IS NULL
    UNION ALL SELECT *, 'is_credit' FROM payment_rows WHERE is_credit IS NULL
    UNION ALL SELECT *, 'is_debit' FROM payment_rows WHERE is_debit IS NULL
    UNION ALL SELECT *, 'is_fraud' FROM chargeback_rows WHERE is_fraud IS NULL
)
