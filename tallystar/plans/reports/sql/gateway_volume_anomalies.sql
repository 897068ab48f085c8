WITH daily AS (
    SELECT gateway_code, paid_on, count(*) AS n
    FROM payment_rows
    WHERE loadable AND listed_gateway IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT gateway_code, fecha,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM daily
         WHERE gateway_code = d.gateway_code AND paid_on = fecha) AS payments,
        (SELECT sum(n) / 4 FROM daily
         WHERE gateway_code = d.gateway_code AND fecha - paid_on IN (7, 14, 21, 28)) AS baseline
    FROM (SELECT DISTINCT gateway_code, paid_on + unnest(range(29))::INT AS fecha FROM daily) AS d
    WHERE fecha < (SELECT max(loaded_at)::DATE FROM stg_payments)
)
SELECT gateway_code, fecha, if(payments < baseline, 'drop', 'peak') AS kind, payments, baseline
FROM judged
WHERE baseline >= 2 AND (payments <= baseline / 4 OR payments >= baseline * 2)
