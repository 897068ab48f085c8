SELECT feed, source_id, listed_currency AS currency_code, listed_gateway AS gateway_code,
    listed_method AS payment_method, paid_on AS payment_date, notified_on AS notification_date,
    debited_on AS debit_date, token_customer, is_credit, is_debit, is_fraud, amount
FROM landed
WHERE loadable
