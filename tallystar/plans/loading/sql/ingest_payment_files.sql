SELECT file_name, source_id AS payment_id, currency_code, gateway_code, payment_method, payment_date,
    token_customer, is_credit, is_debit, amount
FROM landed_rows
WHERE feed = 'payments'
