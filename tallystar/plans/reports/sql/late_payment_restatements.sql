SELECT payment_month, currency_code,
    count(*) FILTER (NOT late) AS on_time_rows,
    coalesce(sum(money) FILTER (NOT late), 0)::DOUBLE AS on_time_amount,
    count(*) FILTER (late) AS late_rows, coalesce(sum(money) FILTER (late), 0)::DOUBLE AS late_amount,
    (max(loaded_at::DATE - paid_on) FILTER (late))::INT AS max_delay_days
FROM (
    SELECT *, date_trunc('month', paid_on)::DATE AS payment_month,
        loaded_at >= payment_month + INTERVAL 1 MONTH + INTERVAL 5 DAYS AS late
    FROM payment_rows
    WHERE paid_on IS NOT NULL
)
GROUP BY ALL
