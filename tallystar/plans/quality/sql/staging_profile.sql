WITH cells AS (
    SELECT feed, date_trunc('month', loaded_at)::DATE AS load_month,
        unnest(['payment_id', 'chargebacks_id', 'payment_date', 'notification_date', 'debit_date', 'amount',
                'currency_code', 'gateway_code', 'payment_method', 'token_customer',
                'is_credit', 'is_debit', 'is_fraud']) AS column_name,
        unnest([payment_id::VARCHAR, chargebacks_id::VARCHAR, payment_date::VARCHAR,
                notification_date::VARCHAR, debit_date::VARCHAR, if(amount = 0, '0', amount::VARCHAR),
                currency_code, gateway_code, payment_method, token_customer,
                is_credit, is_debit, is_fraud]) AS cell
    FROM staged
)
SELECT feed, load_month, column_name, sum(copies)::BIGINT AS row_count,
    sum(if(cell IS NULL, copies, 0))::BIGINT AS null_count, count(cell) AS distinct_count,
    max(if(cell IS NULL, 0, copies)) AS top_count,
    (max(length(cell)) FILTER (NOT regexp_matches(column_name, '(_id|_date|amount)$')))::INT AS max_length
FROM (SELECT *, count(*) AS copies FROM cells SEMI JOIN feed_columns USING (feed, column_name) GROUP BY ALL)
GROUP BY ALL
