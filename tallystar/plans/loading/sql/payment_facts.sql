SELECT source_id,
    (SELECT code_id FROM listed_codes WHERE code = listed_currency) AS currency_code,
    (SELECT code_id FROM listed_codes WHERE code = listed_gateway) AS gateway_code,
    (SELECT code_id FROM listed_codes WHERE code = listed_method) AS payment_method,
    paid_on AS fecha, token_customer, is_credit, is_debit, amount
FROM payment_rows
WHERE loadable
