WITH per_run AS (
    SELECT *, (payment_date, notification_date, debit_date, currency_code, token_customer, amount, is_fraud)
        AS content
    FROM stg_chargebacks
    WHERE chargebacks_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY chargebacks_id, loaded_at
        ORDER BY debit_date DESC NULLS LAST, payment_date DESC NULLS LAST, notification_date DESC NULLS LAST,
            currency_code DESC NULLS LAST, token_customer DESC NULLS LAST, amount DESC NULLS LAST,
            is_fraud DESC NULLS LAST)
),
changes AS (
    SELECT * FROM per_run
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY chargebacks_id ORDER BY loaded_at)
)
SELECT chargebacks_id, (row_number() OVER in_time)::INT AS version, payment_date, notification_date, debit_date,
    currency_code, token_customer, amount, is_fraud, loaded_at AS valid_from,
    lead(loaded_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY chargebacks_id ORDER BY loaded_at)
