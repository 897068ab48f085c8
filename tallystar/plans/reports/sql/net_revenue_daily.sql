SELECT currency_code, fecha, money_in::DOUBLE AS paid, money_out::DOUBLE AS debited,
    (money_in - money_out)::DOUBLE AS net,
    (sum(money_in - money_out) OVER (PARTITION BY currency_code ORDER BY fecha))::DOUBLE AS balance
FROM (
    SELECT currency_code, if(feed = 'payments', paid_on, debited_on) AS fecha,
        coalesce(sum(money) FILTER (feed = 'payments'), 0) AS money_in,
        coalesce(sum(money) FILTER (feed = 'chargebacks'), 0) AS money_out
    FROM staged
    WHERE loadable AND listed_currency IS NOT NULL AND (feed = 'payments' OR debit_date NOT IN (0, 19000101))
    GROUP BY ALL
)
