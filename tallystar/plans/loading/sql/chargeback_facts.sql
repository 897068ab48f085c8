SELECT source_id, paid_on, notified_on, debited_on,
    (SELECT code_id FROM listed_codes WHERE code = listed_currency) AS currency_code,
    token_customer, amount, is_fraud
FROM chargeback_rows
WHERE loadable
