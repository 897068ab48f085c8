SELECT feed, source_id, column_name, value_text, length(rtrim(value_text, ' '))::INT AS actual_length, max_length
FROM (
    SELECT feed, source_id,
        unnest(['currency_code', 'gateway_code', 'payment_method', 'token_customer',
                'is_credit', 'is_debit', 'is_fraud']) AS column_name,
        unnest([currency_code, gateway_code, payment_method, token_customer,
                is_credit, is_debit, is_fraud]) AS value_text,
        unnest([3, 20, 20, 50, 1, 1, 1]) AS max_length
    FROM staged
)
WHERE actual_length > max_length
