SELECT *, chargebacks / nullif(payments, 0) AS count_rate,
    CASE WHEN paid_amount > 0 THEN disputed_amount / paid_amount END AS amount_rate
FROM (
    SELECT year(paid_on) AS anio, month(paid_on) AS mes, listed_currency AS currency_code,
        count(*) FILTER (feed = 'payments') AS payments,
        coalesce(sum(money) FILTER (feed = 'payments'), 0)::DOUBLE AS paid_amount,
        count(*) FILTER (feed = 'chargebacks') AS chargebacks,
        coalesce(sum(money) FILTER (feed = 'chargebacks'), 0)::DOUBLE AS disputed_amount
    FROM staged
    WHERE loadable
    GROUP BY ALL
)
