WITH cases AS (
    SELECT currency_code, min(notified_on) AS opens, max(money) AS money,
        CASE WHEN min(nullif(debited_on, DATE '1900-01-01')) IS NOT NULL
            THEN greatest(opens, min(nullif(debited_on, DATE '1900-01-01'))) END AS closes
    FROM chargeback_rows
    WHERE chargebacks_id IS NOT NULL
    GROUP BY chargebacks_id, currency_code
    HAVING opens IS NOT NULL
)
SELECT d.currency_code, fecha, count(*) FILTER (opens = fecha) AS opened,
    count(*) FILTER (closes = fecha) AS closed,
    count(*) FILTER (closes IS NULL OR closes > fecha) AS open_cases,
    coalesce(sum(money) FILTER (closes IS NULL OR closes > fecha), 0)::DOUBLE AS open_amount
FROM (SELECT DISTINCT currency_code, unnest([opens, closes]) AS fecha FROM cases) AS d
JOIN cases ON cases.currency_code IS NOT DISTINCT FROM d.currency_code AND opens <= fecha
GROUP BY ALL
