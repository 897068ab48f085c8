WITH dumped AS (
    SELECT 'payments' AS feed, payment_id AS source_id, currency_code, gateway_code, payment_method, token_customer,
        [payment_date] AS dates, [is_credit, is_debit] AS flags,
        CASE WHEN isfinite(amount) THEN amount END AS amount, true AS amount_converts
    FROM inferred_payments
    UNION ALL BY NAME
    SELECT 'chargebacks' AS feed, chargebacks_id AS source_id, currency_code, token_customer,
        [payment_date, notification_date, if(debit_date = 0, 19000101, debit_date)] AS dates, [is_fraud] AS flags,
        CASE WHEN is_number THEN TRY_CAST(amount AS DOUBLE) END AS amount,
        amount IS NULL OR is_number OR amount IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS amount_converts
    FROM (
        SELECT *, regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *') AS is_number
        FROM inferred_chargebacks
    )
),
-- A database holds NaN and infinite numbers as null. A flag fits its one character only as a digit.
judged AS MATERIALIZED (
    SELECT *, row_number() OVER () AS place,
        list_transform(dates, lambda day: CASE WHEN day = floor(day) AND day BETWEEN 10000000 AND 99999999
            THEN try_strptime(TRY_CAST(day AS BIGINT)::VARCHAR, '%Y%m%d')::DATE END) AS days,
        list_transform(flags, lambda flag: CASE WHEN flag = floor(flag) AND flag BETWEEN 0 AND 9
            THEN TRY_CAST(flag AS BIGINT)::VARCHAR END) AS digits
    FROM dumped
),
facts AS (
    SELECT place,
        (SELECT code FROM listed_codes WHERE kind = 'currency' AND code = currency_code) AS currency_code,
        (SELECT code FROM listed_codes WHERE kind = 'gateway' AND code = gateway_code) AS gateway_code,
        (SELECT code FROM listed_codes WHERE kind = 'method' AND code = payment_method) AS payment_method,
        days[1] AS payment_date, days[2] AS notification_date, days[3] AS debit_date, token_customer,
        if(feed = 'payments', digits[1], NULL) AS is_credit, digits[2] AS is_debit,
        if(feed = 'chargebacks', digits[1], NULL) AS is_fraud, amount
    FROM judged
    WHERE amount_converts AND days[1] IS NOT NULL AND list_count(digits) = len(flags)
        AND list_count(days) = len(list_filter(dates, lambda day: isfinite(day)))
        AND NOT coalesce(length(rtrim(currency_code, ' ')) > 3 OR length(rtrim(gateway_code, ' ')) > 20
            OR length(rtrim(payment_method, ' ')) > 20 OR length(rtrim(token_customer, ' ')) > 50, false)
)
SELECT feed, source_id, facts.place IS NULL AS rejected, facts.* EXCLUDE (place)
FROM judged LEFT JOIN facts ON facts.place = judged.place
