WITH feed_files AS (
    SELECT file_id, folder AS feed, file_name, landed_at
    FROM landed_files
    WHERE folder IN ('payments', 'chargebacks') AND ends_with(file_name, '.csv')
),
feed_columns AS (
    SELECT feed, len(names) AS width, unnest(names) AS column_name, unnest(range(1, len(names) + 1)) AS place
    FROM (VALUES
        ('payments', ['payment_id', 'currency_code', 'gateway_code', 'payment_method', 'payment_date',
                      'token_customer', 'is_credit', 'is_debit', 'amount']),
        ('chargebacks', ['chargebacks_id', 'payment_date', 'notification_date', 'debit_date',
                         'currency_code', 'token_customer', 'amount', 'is_fraud'])
    ) AS feeds (feed, names)
),
-- The non-blank lines of feed files.
feed_lines AS (
    SELECT *, regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;]*);', 1) AS fields
    FROM landed_lines JOIN feed_files USING (file_id)
    WHERE trim(line_text, ' ') <> ''
),
-- One row per field of each line that has the right number of them.
feed_fields AS (
    SELECT *,
        CASE WHEN unquoted NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN unquoted END AS field,
        CASE WHEN regexp_full_match(field, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN trim(field, ' ') END AS numeral,
        CASE WHEN TRY_CAST(numeral AS DECIMAL(38, 18)) % 1 = 0
            THEN TRY_CAST(TRY_CAST(numeral AS DECIMAL(38, 18)) AS BIGINT) END AS whole,
        field IS NOT NULL AND CASE
            WHEN column_name = 'amount' THEN numeral IS NULL
            ELSE regexp_matches(column_name, '_(id|date)$') AND whole IS NULL END AS unreadable
    FROM (
        SELECT line_id, file_id, column_name, place,
            CASE WHEN fields[place] LIKE '"%"' THEN replace(fields[place][2:-2], '""', '"')
                ELSE fields[place] END AS unquoted
        FROM feed_lines JOIN feed_columns USING (feed)
        WHERE len(fields) = width
    )
),
-- The well-formed lines, as rows.
landed_rows AS (
    SELECT feed, file_id, file_name, landed_at AS loaded_at,
        max(whole) FILTER (place = 1) AS source_id,
        max(field) FILTER (column_name = 'currency_code') AS currency_code,
        max(field) FILTER (column_name = 'gateway_code') AS gateway_code,
        max(field) FILTER (column_name = 'payment_method') AS payment_method,
        max(whole) FILTER (column_name = 'payment_date') AS payment_date,
        max(whole) FILTER (column_name = 'notification_date') AS notification_date,
        max(whole) FILTER (column_name = 'debit_date') AS debit_date,
        max(field) FILTER (column_name = 'token_customer') AS token_customer,
        max(field) FILTER (column_name = 'is_credit') AS is_credit,
        max(field) FILTER (column_name = 'is_debit') AS is_debit,
        max(field) FILTER (column_name = 'is_fraud') AS is_fraud,
        max(TRY_CAST(numeral AS DOUBLE)) FILTER (column_name = 'amount') AS amount
    FROM feed_fields JOIN feed_files USING (file_id)
    GROUP BY feed, file_id, file_name, landed_at, line_id
    HAVING NOT bool_or(unreadable)
),
-- Staged and landed rows of both feeds, with their days, their amounts in cents and their faults.
judged_rows AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN payment_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(payment_date::VARCHAR, '%Y%m%d')::DATE END AS paid_on,
        CASE WHEN notification_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(notification_date::VARCHAR, '%Y%m%d')::DATE END AS notified_on,
        CASE WHEN debit_date = 0 THEN DATE '1900-01-01' WHEN debit_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(debit_date::VARCHAR, '%Y%m%d')::DATE END AS debited_on,
        CASE WHEN abs(amount) < 0.001 THEN 0
            WHEN abs(amount) < 1e15 THEN TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) END AS money,
        CASE feed WHEN 'payments' THEN is_credit IS NULL OR is_debit IS NULL
            ELSE is_fraud IS NULL END AS missing_flag,
        coalesce(length(rtrim(currency_code, ' ')) > 3 OR length(rtrim(gateway_code, ' ')) > 20
            OR length(rtrim(payment_method, ' ')) > 20 OR length(rtrim(token_customer, ' ')) > 50
            OR length(rtrim(is_credit, ' ')) > 1 OR length(rtrim(is_debit, ' ')) > 1
            OR length(rtrim(is_fraud, ' ')) > 1, false) AS too_long,
        (payment_date IS NOT NULL AND paid_on IS NULL)
            OR (notification_date IS NOT NULL AND notified_on IS NULL)
            OR (debit_date IS NOT NULL AND debited_on IS NULL) AS bad_date,
        NOT (missing_flag OR too_long OR bad_date) AS sound,
        sound AND payment_date IS NOT NULL AS loadable
    FROM (
        SELECT true AS is_staged, 'payments' AS feed, payment_id AS source_id, * FROM stg_payments
        UNION ALL BY NAME
        SELECT true AS is_staged, 'chargebacks' AS feed, chargebacks_id AS source_id, * FROM stg_chargebacks
        UNION ALL BY NAME
        SELECT false AS is_staged, * FROM landed_rows
    )
    LEFT JOIN (SELECT code AS listed_currency FROM listed_codes WHERE kind = 'currency')
        ON currency_code = listed_currency
    LEFT JOIN (SELECT code AS listed_gateway FROM listed_codes WHERE kind = 'gateway')
        ON gateway_code = listed_gateway
    LEFT JOIN (SELECT code AS listed_method FROM listed_codes WHERE kind = 'method')
        ON payment_method = listed_method
),
staged AS (SELECT * FROM judged_rows WHERE is_staged),
landed AS (SELECT * FROM judged_rows WHERE NOT is_staged),
payment_rows AS (SELECT * FROM staged WHERE feed = 'payments'),
chargeback_rows AS (SELECT * FROM staged WHERE feed = 'chargebacks'),
-- Each dimension member that a row brings, as text.
row_members AS NOT MATERIALIZED (
    SELECT * FROM (
        SELECT is_staged, loaded_at,
            unnest(['tiempo_dim', 'tiempo_dim', 'tiempo_dim', 'divisa_dim', 'gateway_dim', 'metodopago_dim'])
                AS table_name,
            unnest([paid_on::VARCHAR, notified_on::VARCHAR, debited_on::VARCHAR,
                CASE WHEN length(rtrim(currency_code, ' ')) <= 3
                    AND (feed = 'chargebacks' OR gateway_code IS NOT NULL) THEN currency_code END,
                CASE WHEN length(rtrim(gateway_code, ' ')) <= 20 THEN gateway_code END,
                CASE WHEN length(rtrim(payment_method, ' ')) <= 20 THEN payment_method END]) AS member
        FROM judged_rows
    ) WHERE member IS NOT NULL
),
listed_members AS (
    SELECT table_name, code AS member
    FROM listed_codes
    JOIN (VALUES ('currency', 'divisa_dim'), ('gateway', 'gateway_dim'), ('method', 'metodopago_dim'))
        AS kinds (kind, table_name) USING (kind)
),
-- The different combinations in which rows of the two feeds can match.
match_rows AS (
    SELECT DISTINCT feed, source_id, token_customer, paid_on, currency_code, amount
    FROM staged
    WHERE source_id IS NOT NULL AND token_customer IS NOT NULL AND paid_on IS NOT NULL
        AND currency_code IS NOT NULL AND money IS NOT NULL
)
